SELECT order_id, product_id, seller_id, price, freight_value,
       (price::DECIMAL(18, 2) + freight_value::DECIMAL(18, 2))::DOUBLE AS total_item_value
FROM raw_order_items
