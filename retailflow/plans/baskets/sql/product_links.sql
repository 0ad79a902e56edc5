-- Every ordered pair of different products with the number of orders that hold both.
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_orders
FROM shop_order_lines a JOIN shop_order_lines b USING (order_id)
WHERE a.product_id <> b.product_id
GROUP BY ALL
