-- The products whose name or set of listed buyers the two feeds change.
-- uses: order_buyers, merge_line_changes, merge_product_updates
WITH stored AS (SELECT product_id, customer_id FROM shop_order_lines NATURAL JOIN order_buyers),
live AS (SELECT product_id, customer_id FROM merge_line_changes NATURAL JOIN order_buyers),
gained AS (SELECT product_id AS id, count(*) AS n FROM (FROM live EXCEPT FROM stored) GROUP BY ALL),
lost AS (SELECT product_id AS id, count(*) AS n FROM (FROM stored EXCEPT FROM live) GROUP BY ALL)
SELECT id AS productID, p.name AS stored_name, m.name AS live_name,
    coalesce(gained.n, 0) AS buyers_gained, coalesce(lost.n, 0) AS buyers_lost
FROM shop_products p
JOIN merge_product_updates m USING (id)
LEFT JOIN gained USING (id)
LEFT JOIN lost USING (id)
WHERE p.name IS DISTINCT FROM m.name OR gained.n > 0 OR lost.n > 0
