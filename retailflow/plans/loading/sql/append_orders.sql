-- The stored orders, and the delivered ones with a new, unique id and a known customer or none.
-- uses: load_orders, load_customers
WITH known AS (SELECT id FROM shop_customers UNION SELECT id FROM load_customers)
SELECT id, dateplaced AS datePlaced, dateshipped AS dateShipped, customer_id, false AS appended
FROM shop_orders
UNION ALL
SELECT *, true
FROM (FROM load_orders QUALIFY count(id) OVER (PARTITION BY id) = 1)
WHERE id NOT IN (SELECT id FROM shop_orders)
    AND (customer_id IS NULL OR customer_id IN (FROM known))
