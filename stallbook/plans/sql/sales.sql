-- The wide Silver table with a short name for the category and an exact item value.
SELECT *, product_category_name_english AS category, total_item_value::DECIMAL(18, 2) AS amount
FROM $silver_orders_enriched
