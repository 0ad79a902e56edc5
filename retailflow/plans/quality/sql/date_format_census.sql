-- The values of each date column by shape.
-- uses: clean_customers, clean_orders, date_readings
SELECT column_name, shape, count(*) AS value_count, count(parsed) AS parsed_count,
    min(parsed) AS earliest, max(parsed) AS latest
FROM (
    SELECT 'bd' AS column_name, bd AS cell FROM clean_customers
    UNION ALL SELECT 'ordered', ordered FROM clean_orders
    UNION ALL SELECT 'shipped', shipped FROM clean_orders
)
JOIN date_readings ON written IS NOT DISTINCT FROM cell
GROUP BY ALL
