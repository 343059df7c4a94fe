SELECT file_id, fields[1] AS order_id, wholes[2] AS order_item_id, fields[3] AS product_id, fields[4] AS seller_id,
       fields[5] AS shipping_limit_date, numbers[6] AS price, numbers[7] AS freight_value,
       (fields[2] IS NOT NULL AND order_item_id IS NULL)::INT + (fields[6] IS NOT NULL AND price IS NULL)::INT
           + (fields[7] IS NOT NULL AND freight_value IS NULL)::INT AS bad_numbers
FROM $delivered_records
WHERE loaded AND source_table = 'order_items'
