-- The orders whose customer exists and has a known zip.
-- uses: printed_customers
SELECT id AS order_id, * EXCLUDE (id)
FROM shop_orders JOIN printed_customers USING (customer_id)
WHERE located
