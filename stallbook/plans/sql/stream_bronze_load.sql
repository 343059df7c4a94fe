SELECT file_id, f.source_table, accepted,
       count(*) FILTER (loaded) AS rows_loaded,
       count(*) FILTER (NOT loaded) AS rows_rejected
FROM $delivered_files f
LEFT JOIN $delivered_records USING (file_id)
WHERE file_id IS NOT NULL
GROUP BY ALL
