-- One row per column of each loaded record, with its text and whether its typed value is null.
SELECT source_table, names[place] AS name, fields[place] AS text,
       CASE WHEN name IN ('price', 'freight_value', 'payment_value') THEN numbers[place] IS NULL
            WHEN regexp_full_match(name, '.*_(item_id|sequential|installments|score|qty|g|cm)')
                THEN wholes[place] IS NULL
            ELSE fields[place] IS NULL END AS is_null
FROM (SELECT *, generate_subscripts(names, 1) AS place FROM $delivered_records WHERE loaded)
