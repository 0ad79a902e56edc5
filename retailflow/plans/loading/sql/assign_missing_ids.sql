-- Given ids, and new ones above the largest for the rows without any.
-- uses: typed_customers, typed_products, typed_orders
WITH staged (source_table, given, is_generated, details) AS (
    SELECT 'raw_customers', id, fields.id IS NULL, details FROM typed_customers
    UNION ALL SELECT 'raw_products', id, fields.id IS NULL, details FROM typed_products
    UNION ALL SELECT 'raw_orders', id, fields.oid IS NULL, details FROM typed_orders
), numbered AS (
    SELECT *, coalesce(max(given) OVER (PARTITION BY source_table), 0) AS largest,
        row_number() OVER (PARTITION BY source_table, is_generated ORDER BY details) AS place
    FROM staged
)
SELECT source_table, if(is_generated, largest + place, given) AS id, is_generated, details
FROM numbered
WHERE is_generated OR given IS NOT NULL
