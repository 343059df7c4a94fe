SELECT source_table,
       count(file_id) AS files,
       count(*) FILTER (NOT accepted) AS files_refused,
       coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded,
       coalesce(sum(rows_rejected), 0)::BIGINT AS rows_rejected,
       coalesce(max(null_cells), 0) AS null_cells
FROM (SELECT DISTINCT source_table FROM $delivered_files)
LEFT JOIN $stream_bronze_load USING (source_table)
LEFT JOIN (SELECT source_table, count(*) FILTER (is_null) AS null_cells FROM $loaded_cells GROUP BY ALL)
    USING (source_table)
GROUP BY ALL
