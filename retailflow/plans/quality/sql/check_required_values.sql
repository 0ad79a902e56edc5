-- The rows that lack a required id.
-- uses: typed_customers, typed_products, typed_orders, clean_units
WITH lacking (source_table, column_name, row_text) AS (
    SELECT 'raw_customers', 'id', '|' || details FROM typed_customers WHERE fields.id IS NULL
    UNION ALL
    SELECT 'raw_products', 'id', '|' || details FROM typed_products WHERE fields.id IS NULL
    UNION ALL
    SELECT 'raw_orders', 'oid', '|' || details FROM typed_orders WHERE fields.oid IS NULL
    UNION ALL
    SELECT 'raw_orderlines', 'oid', concat('|', pid) FROM clean_units WHERE oid IS NULL
    UNION ALL
    SELECT 'raw_orderlines', 'pid', concat(oid, '|') FROM clean_units WHERE pid IS NULL
)
SELECT *, count(*) AS row_count FROM lacking GROUP BY ALL
