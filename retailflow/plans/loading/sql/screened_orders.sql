-- Every order row with its outcome.
-- uses: typed_orders, screened_customers
SELECT o.*, CASE
    WHEN o.faults <> [] THEN 'bad_value'
    WHEN count(o.id) OVER (PARTITION BY o.id, o.faults = []) > 1 THEN 'repeated_key'
    WHEN o.customer_id IS NOT NULL AND c.id IS NULL THEN 'orphan'
    ELSE 'loaded' END AS outcome
FROM typed_orders o
LEFT JOIN screened_customers c ON c.id = o.customer_id AND c.outcome = 'loaded'
