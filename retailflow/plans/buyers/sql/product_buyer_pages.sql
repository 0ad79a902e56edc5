-- Who bought each product, a thousand buyers to a row.
-- uses: order_buyers
WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY product_id ORDER BY customer_id) + 999) // 1000 AS n
    FROM (
        SELECT DISTINCT product_id, customer_id, label
        FROM shop_order_lines NATURAL JOIN order_buyers
    )
)
SELECT id AS productID, coalesce(n, 1)::INTEGER AS page,
    (count(*) OVER (PARTITION BY id))::INTEGER AS page_count, name AS productName,
    coalesce(string_agg(label, ', ' ORDER BY customer_id), '') AS customers
FROM shop_products LEFT JOIN numbered ON product_id = id
GROUP BY id, name, n
