-- The buyers report of the table that the using statement provides as reported_lines.
-- uses: order_buyers
WITH listed AS (
    SELECT product_id, string_agg(label, ', ' ORDER BY customer_id) AS labels
    FROM (
        SELECT DISTINCT product_id, customer_id, label FROM reported_lines NATURAL JOIN order_buyers
    )
    GROUP BY product_id
)
SELECT id AS productID, name AS productName, coalesce(labels, '') AS customers
FROM shop_products LEFT JOIN listed ON product_id = id
