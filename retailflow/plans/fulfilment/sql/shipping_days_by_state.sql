-- Waits from order to shipment per state and month.
-- uses: located_orders
WITH waits AS (
    SELECT *, if(dateshipped >= dateplaced, dateshipped - dateplaced, NULL)::INTEGER AS wait
    FROM located_orders
    WHERE dateplaced IS NOT NULL
)
SELECT state, date_trunc('month', dateplaced)::DATE AS order_month, count(*) AS order_count,
    count(*) FILTER (dateshipped IS NULL) AS unshipped_count,
    count(*) FILTER (dateshipped < dateplaced) AS backwards_count,
    avg(wait) AS mean_days,
    list(wait ORDER BY wait NULLS LAST)[(count(wait) * 5 + 9) // 10] AS median_days,
    list(wait ORDER BY wait NULLS LAST)[(count(wait) * 9 + 9) // 10] AS p90_days
FROM waits
GROUP BY ALL
