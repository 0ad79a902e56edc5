-- The orders whose total differs between the stored and the updated prices.
-- uses: order_totals, merge_product_updates
WITH repriced AS (
    SELECT order_id, sum(currentPrice::DECIMAL(38, 2) * quantity) AS new_total
    FROM shop_order_lines JOIN merge_product_updates ON id = product_id
    GROUP BY order_id
)
SELECT order_id, customer_id, order_total AS old_total, new_total,
    new_total - order_total AS total_change
FROM order_totals JOIN repriced USING (order_id)
WHERE order_total IS DISTINCT FROM new_total
