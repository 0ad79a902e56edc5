-- The ids and zips that more than one loaded row holds.
-- uses: load_cities, load_customers, load_products, load_orders
SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'cities' AS table_name, zip::BIGINT AS key_value FROM load_cities
    UNION ALL SELECT 'customers', id FROM load_customers
    UNION ALL SELECT 'products', id FROM load_products
    UNION ALL SELECT 'orders', id FROM load_orders
)
GROUP BY ALL
HAVING count(key_value) > 1
