-- All pairs of products with five or more buyers whose buyers are at least 30% the same.
WITH buyers AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS audience
    FROM (
        SELECT DISTINCT product_id, customer_id
        FROM shop_order_lines
        JOIN shop_products p ON p.id = product_id
        JOIN shop_orders o ON o.id = order_id
        JOIN shop_customers c ON c.id = customer_id
    )
    QUALIFY audience >= 5
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_buyers,
    count(*) / (a.audience + b.audience - count(*)) AS similarity
FROM buyers a JOIN buyers b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.audience, b.audience
HAVING 10 * count(*) >= 3 * (a.audience + b.audience - count(*))
