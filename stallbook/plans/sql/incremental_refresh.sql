SELECT 0 AS batch, * FROM $board_digest
UNION ALL SELECT 1, * FROM (
    WITH arrived AS (SELECT * FROM order_updates WHERE received_at < '2025-07-01')
    SELECT * FROM (WITH order_updates AS (SELECT * FROM arrived) SELECT * FROM $updated_digest)
)
UNION ALL SELECT 2, * FROM (
    WITH arrived AS (SELECT * FROM order_updates WHERE received_at < '2025-07-06')
    SELECT * FROM (WITH order_updates AS (SELECT * FROM arrived) SELECT * FROM $updated_digest)
)
UNION ALL SELECT 3, * FROM $updated_digest
