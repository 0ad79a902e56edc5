-- The order lines after the feed: each changed line is what its last applied change made it.
-- uses: validate_line_changes
WITH last_applied AS (
    SELECT DISTINCT * FROM line_changes
    WHERE seq IN (
        SELECT max(seq) FROM validate_line_changes WHERE verdict = 'applied'
        GROUP BY order_id, product_id
    )
)
SELECT order_id, product_id, quantity, seq AS inserted_seq FROM last_applied WHERE op = 'insert'
UNION ALL
SELECT *, NULL FROM shop_order_lines ANTI JOIN last_applied USING (order_id, product_id)
