-- Every customer's orders, products and spend, ranked by spend.
WITH summed AS (
    SELECT c.id AS customer_id, count(DISTINCT o.id) AS order_count,
        min(dateplaced) AS first_order, max(dateplaced) AS last_order,
        count(DISTINCT p.id) AS product_count, sum(currentprice::DECIMAL(38, 2) * quantity) AS spend
    FROM shop_customers c
    LEFT JOIN shop_orders o ON o.customer_id = c.id
    LEFT JOIN shop_order_lines ON order_id = o.id
    LEFT JOIN shop_products p ON p.id = product_id
    GROUP BY c.id
)
SELECT *, if(spend IS NULL, NULL, rank() OVER (ORDER BY spend DESC NULLS LAST)) AS spend_rank
FROM summed
