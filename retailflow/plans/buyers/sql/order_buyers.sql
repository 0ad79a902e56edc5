-- The buyer of every order whose customer has a full name.
SELECT o.id AS order_id, customer_id, customer_id || ' ' || firstname || ' ' || lastname AS label
FROM shop_orders o JOIN shop_customers c ON c.id = o.customer_id
WHERE label IS NOT NULL
