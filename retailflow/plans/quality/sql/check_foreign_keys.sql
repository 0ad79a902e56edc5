-- The keys that are referred to but missing, per relationship.
-- uses: typed_customers, typed_products, typed_orders, typed_units
WITH orphans (relationship, missing_key) AS (
    SELECT 'order_customer', customer_id
    FROM typed_orders ANTI JOIN typed_customers c ON c.id = customer_id
    UNION ALL
    SELECT 'line_order', order_id FROM typed_units ANTI JOIN typed_orders ON id = order_id
    UNION ALL
    SELECT 'line_product', product_id FROM typed_units ANTI JOIN typed_products ON id = product_id
    UNION ALL
    SELECT 'customer_city', zip::BIGINT FROM shop_customers ANTI JOIN shop_cities USING (zip)
    UNION ALL
    SELECT 'update_product', product_id
    FROM product_updates ANTI JOIN shop_products ON id = product_id
)
SELECT relationship, missing_key, count(*) AS child_rows
FROM orphans
WHERE missing_key IS NOT NULL
GROUP BY ALL
