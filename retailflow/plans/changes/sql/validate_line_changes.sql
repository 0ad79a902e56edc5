-- The verdict on every line change.
WITH checked AS (
    SELECT *, CASE
        WHEN op NOT IN ('insert', 'delete') THEN 'unknown_op'
        WHEN order_id IS NULL OR product_id IS NULL THEN 'missing_key'
        WHEN op = 'delete' THEN NULL
        WHEN order_id NOT IN (SELECT id FROM shop_orders) THEN 'unknown_order'
        WHEN product_id NOT IN (SELECT id FROM shop_products) THEN 'unknown_product' END AS fault
    FROM (SELECT DISTINCT seq, op, order_id, product_id FROM line_changes)
), replayed AS (
    SELECT c.*, coalesce(
        lag(op = 'insert') OVER (PARTITION BY c.order_id, c.product_id, fault ORDER BY seq),
        l.order_id IS NOT NULL
    ) AS present
    FROM checked c
    LEFT JOIN shop_order_lines l ON l.order_id = c.order_id AND l.product_id = c.product_id
)
SELECT seq, op, order_id, product_id, coalesce(fault, CASE
    WHEN op = 'insert' AND present THEN 'duplicate'
    WHEN op = 'delete' AND NOT present THEN 'no_such_line'
    ELSE 'applied' END) AS verdict
FROM replayed
