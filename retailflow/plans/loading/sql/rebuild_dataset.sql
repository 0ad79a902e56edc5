-- The size of each table loaded from the CSV lines, and whether all constraints hold.
-- uses: csv_customers AS raw_customers, csv_products AS raw_products
-- uses: csv_orders AS raw_orders, csv_units AS raw_orderlines
-- uses: load_cities, load_customers, load_products, load_orders, load_order_lines
-- uses: assign_missing_ids, check_domains, check_primary_keys
WITH sizes (table_name, row_count, null_cells) AS (
    SELECT 'cities', count(*), 2 * count(*) - count(city) - count(state) FROM load_cities
    UNION ALL
    SELECT 'customers', count(*), 8 * count(*) - count(firstName) - count(lastName) - count(email)
        - count(address1) - count(address2) - count(birthdate) - count(zip)
    FROM load_customers
    UNION ALL
    SELECT 'products', count(*),
        3 * count(*) - count(name) - count(currentPrice) - count(availableQuantity)
    FROM load_products
    UNION ALL
    SELECT 'orders', count(*),
        3 * count(*) - count(datePlaced) - count(dateShipped) - count(customer_id)
    FROM load_orders
    UNION ALL SELECT 'order_lines', count(*), 0 FROM load_order_lines
    UNION ALL SELECT 'price_history', 0, 0
), orphans AS (
    SELECT 'raw_customers', customer_id FROM load_orders WHERE customer_id IS NOT NULL
    UNION SELECT 'raw_orders', order_id FROM load_order_lines
    UNION SELECT 'raw_products', product_id FROM load_order_lines
    EXCEPT SELECT source_table, id FROM assign_missing_ids
)
SELECT *, NOT (
    EXISTS (FROM check_domains) OR EXISTS (FROM check_primary_keys) OR EXISTS (FROM orphans)
) AS published
FROM sizes
