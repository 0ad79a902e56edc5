-- Every row that a screened load publishes, as one text.
-- uses: screened_customers, screened_products, screened_orders, screened_units
WITH people AS (
    SELECT *, lpad(zip::VARCHAR, 5, '0') AS printed_zip, coalesce(id, coalesce(max(id) OVER (), 0)
        + row_number() OVER (PARTITION BY fields.id IS NULL ORDER BY details)) AS final_id
    FROM screened_customers QUALIFY outcome = 'loaded'
), placed AS (
    SELECT *, coalesce(id, coalesce(max(id) OVER (), 0)
        + row_number() OVER (PARTITION BY fields.oid IS NULL ORDER BY details)) AS final_id
    FROM screened_orders QUALIFY outcome = 'loaded'
), published (table_name, texts) AS (
    SELECT DISTINCT 'cities', [printed_zip, fields.ct, fields.st] FROM people WHERE zip IS NOT NULL
    UNION ALL
    SELECT 'customers', [final_id::VARCHAR, fields.fn, fields.ln, fields.em, fields.s1, fields.s2,
        NULL, birthdate::VARCHAR, printed_zip]
    FROM people
    UNION ALL
    SELECT 'products',
        [final_id::VARCHAR, fields.name, currentPrice::VARCHAR, availableQuantity::VARCHAR]
    FROM screened_products WHERE outcome = 'loaded'
    UNION ALL
    SELECT 'orders',
        [final_id::VARCHAR, datePlaced::VARCHAR, dateShipped::VARCHAR, customer_id::VARCHAR]
    FROM placed
    UNION ALL
    SELECT 'order_lines', [order_id, product_id, count(*)]::VARCHAR[]
    FROM screened_units WHERE outcome = 'loaded' GROUP BY order_id, product_id
)
SELECT table_name, array_to_string([coalesce(v, '') FOR v IN texts], '|') AS row_text FROM published
