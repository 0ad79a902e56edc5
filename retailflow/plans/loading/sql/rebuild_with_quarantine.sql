-- The number of rows per extract and outcome.
-- uses: screened_customers, screened_products, screened_orders, screened_units
SELECT source_table, outcome, count(*) AS row_count
FROM (
    SELECT 'raw_customers' AS source_table, outcome FROM screened_customers
    UNION ALL SELECT 'raw_products', outcome FROM screened_products
    UNION ALL SELECT 'raw_orders', outcome FROM screened_orders
    UNION ALL SELECT 'raw_orderlines', outcome FROM screened_units
)
GROUP BY ALL
