-- The distinct typed orders that have an id, flagged if their customer is unknown.
-- uses: load_orders, load_customers
SELECT DISTINCT o.*,
    customer_id IS NOT NULL AND NOT EXISTS (FROM load_customers c WHERE c.id = o.customer_id)
        AS is_orphan
FROM load_orders o
WHERE id IS NOT NULL
