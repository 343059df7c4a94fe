-- The records of accepted files, each as a list of fields in which a missing value is null.
WITH lines AS (
    SELECT source_table, names, file_id, unnest(regexp_extract_all(content, '(?:"[^"]*"|[^"\n])+')[2:]) AS line
    FROM $delivered_files
    WHERE accepted
), split AS (
    SELECT *, regexp_extract_all(regexp_replace(line, '\r\z', '') || ',', '((?:"[^"]*")+|[^,]*),', 1) AS quoted
    FROM lines
    WHERE line <> chr(13)
), unquoted AS (
    SELECT *, [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) FOR field IN quoted] AS texts FROM split
)
SELECT source_table, names, file_id, line, len(texts) <= len(names) AS loaded,
       [if(field IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA',
                     '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, field)
        FOR field IN texts] AS fields,
       [if(regexp_full_match(field, '[+-]?\d+'), try_cast(field AS BIGINT), NULL) FOR field IN texts] AS wholes,
       [if(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(field AS DOUBLE), NULL)
        FOR field IN texts] AS numbers
FROM unquoted
