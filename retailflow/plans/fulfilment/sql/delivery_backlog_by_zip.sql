-- The orders placed, shipped and open per zip and day with activity.
-- uses: located_orders
WITH counted AS (
    FROM located_orders WHERE coalesce(dateshipped, dateplaced) >= dateplaced
), days AS (
    SELECT zip, dateplaced AS activity_date FROM counted
    UNION SELECT zip, dateshipped FROM counted WHERE dateshipped IS NOT NULL
)
SELECT zip, activity_date,
    count(*) FILTER (dateplaced = activity_date) AS placed_orders,
    count(*) FILTER (dateshipped = activity_date) AS shipped_orders,
    count(*) FILTER (
        dateplaced <= activity_date AND (dateshipped IS NULL OR dateshipped > activity_date)
    ) AS open_orders
FROM days JOIN counted USING (zip)
GROUP BY ALL
