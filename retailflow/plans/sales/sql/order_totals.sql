-- Every order's items and total at current prices.
WITH items AS (
    SELECT order_id, currentprice::DECIMAL(38, 2) * quantity AS amount
    FROM shop_order_lines JOIN shop_products ON id = product_id
)
SELECT id AS order_id, customer_id, count(items.order_id) AS item_count,
    count(items.order_id) - count(amount) AS unpriced_items, sum(amount) AS order_total
FROM shop_orders LEFT JOIN items ON items.order_id = id
GROUP BY id, customer_id
