-- Every product's orders, units, revenue and buyers.
WITH sold AS (
    SELECT product_id, quantity, dateplaced, c.id AS buyer,
        count(*) OVER (PARTITION BY product_id, c.id) > 1 AS repeats
    FROM shop_order_lines
    JOIN shop_orders o ON o.id = order_id
    LEFT JOIN shop_customers c ON c.id = customer_id
)
SELECT id AS product_id, count(sold.product_id) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    currentprice::DECIMAL(38, 2) * units AS revenue,
    count(DISTINCT buyer) AS buyer_count,
    count(DISTINCT buyer) FILTER (repeats) AS repeat_buyers,
    max(dateplaced) AS last_ordered
FROM shop_products LEFT JOIN sold ON sold.product_id = id
GROUP BY id, currentprice
