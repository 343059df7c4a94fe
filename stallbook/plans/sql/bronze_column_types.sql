WITH counted AS (
    SELECT source_table, upper(name) AS column_name,
           count(*) - count(text) AS missing_values,
           count(*) FILTER (NOT regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS non_numeric_values,
           count(*) FILTER (regexp_full_match(text, '[+-]?\d+')) = count(*) AS all_whole
    FROM $loaded_cells
    GROUP BY ALL
)
SELECT source_table, column_name,
       CASE WHEN non_numeric_values > 0 THEN 'VARCHAR' WHEN all_whole THEN 'NUMBER' ELSE 'FLOAT' END AS inferred_type,
       missing_values, non_numeric_values
FROM counted
