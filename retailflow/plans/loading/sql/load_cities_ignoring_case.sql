-- The places of the customer extract without regard to case or trailing spaces.
-- uses: load_cities
SELECT zip, lower(rtrim(city, ' ')) AS city_key, lower(rtrim(state, ' ')) AS state_key,
    first(c.city ORDER BY c.city, c.state) AS city,
    first(c.state ORDER BY c.city, c.state) AS state,
    count(*) AS spelling_count, count(*) OVER (PARTITION BY zip) > 1 AS still_conflicts
FROM load_cities c
GROUP BY 1, 2, 3
