-- Every sold unit with its outcome.
-- uses: typed_units, screened_orders, screened_products
SELECT u.order_id, u.product_id, CASE
    WHEN u.fields.oid IS NULL OR u.fields.pid IS NULL THEN 'incomplete'
    WHEN u.faults <> [] THEN 'bad_value'
    WHEN o.id IS NULL OR p.id IS NULL THEN 'orphan'
    ELSE 'loaded' END AS outcome
FROM typed_units u
LEFT JOIN screened_orders o ON o.id = u.order_id AND o.outcome = 'loaded'
LEFT JOIN screened_products p ON p.id = u.product_id AND p.outcome = 'loaded'
