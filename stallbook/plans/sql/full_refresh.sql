-- The loaded records take the place of the exported tables in every statement below.
WITH records AS MATERIALIZED (SELECT source_table, fields AS f, wholes, numbers FROM $delivered_records WHERE loaded),
raw_orders AS (
    SELECT f[1] AS order_id, f[2] AS customer_id, f[3] AS order_status, f[4] AS order_purchase_timestamp,
           f[5] AS order_approved_at, f[6] AS order_delivered_carrier_date, f[7] AS order_delivered_customer_date,
           f[8] AS order_estimated_delivery_date
    FROM records WHERE source_table = 'orders'
), raw_order_items AS (
    SELECT * FROM $bronze_items_typed
), raw_order_reviews AS (
    SELECT * FROM $bronze_reviews_parsed
), raw_order_payments AS (
    SELECT f[1] AS order_id, wholes[2] AS payment_sequential, f[3] AS payment_type, wholes[4] AS payment_installments,
           numbers[5] AS payment_value
    FROM records WHERE source_table = 'order_payments'
), raw_customers AS (
    SELECT f[1] AS customer_id, f[4] AS customer_city, f[5] AS customer_state
    FROM records WHERE source_table = 'customers'
), raw_products AS (
    SELECT f[1] AS product_id, f[2] AS product_category_name FROM records WHERE source_table = 'products'
), raw_sellers AS (
    SELECT f[1] AS seller_id, f[3] AS seller_city, f[4] AS seller_state FROM records WHERE source_table = 'sellers'
), raw_category_translation AS (
    SELECT f[1] AS product_category_name, f[2] AS product_category_name_english
    FROM records WHERE source_table = 'category_translation'
)
SELECT 'bronze' AS layer, source_table AS table_name, rows_loaded AS row_count, NULL::DOUBLE AS revenue
FROM $bronze_load
UNION ALL SELECT 'silver', 'orders_enriched', count(*), coalesce(sum(amount), 0)::DOUBLE FROM $sales
UNION ALL SELECT 'silver', 'reviews_clean', count(*), NULL FROM $silver_reviews_clean
UNION ALL SELECT 'gold', mart, row_count, revenue FROM $gold_refresh
UNION ALL SELECT 'gold', 'board_digest', count(*), NULL FROM $board_digest
