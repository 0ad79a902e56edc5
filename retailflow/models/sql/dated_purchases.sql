-- The dated lines whose product, order and customer exist.
SELECT customer_id, product_id, dateplaced
FROM shop_order_lines
JOIN shop_products p ON p.id = product_id
JOIN shop_orders o ON o.id = order_id
JOIN shop_customers c ON c.id = customer_id
WHERE dateplaced IS NOT NULL
