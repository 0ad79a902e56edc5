-- Every field that does not fit its type or length.
-- uses: typed_customers, typed_products, typed_orders, typed_units
SELECT source_table, fault[1] AS column_name, fault[2] AS bad_value, fault[3] AS problem
FROM (
    SELECT 'raw_customers' AS source_table, unnest(faults) AS fault FROM typed_customers
    UNION ALL SELECT 'raw_products', unnest(faults) FROM typed_products
    UNION ALL SELECT 'raw_orders', unnest(faults) FROM typed_orders
    UNION ALL SELECT 'raw_orderlines', unnest(faults) FROM typed_units
)
