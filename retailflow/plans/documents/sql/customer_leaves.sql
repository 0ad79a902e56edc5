-- One row per item, per order without items and per customer without orders.
-- uses: printed_customers, stored_items
SELECT c.*, o.id AS order_id, dateplaced, dateshipped, product_id, quantity, name,
    sum(currentprice::DECIMAL(38, 2) * quantity) OVER (PARTITION BY o.id) AS total
FROM printed_customers c
LEFT JOIN shop_orders o USING (customer_id)
LEFT JOIN stored_items i ON i.order_id = o.id
