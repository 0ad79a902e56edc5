-- Each zip with its customers and their orders.
-- uses: region_entries
SELECT zip, to_json({
    'zip': zip, 'city': city, 'state': state,
    'customers': coalesce(list(entry ORDER BY place) FILTER (place IS NOT NULL), [])
})::VARCHAR AS doc
FROM (SELECT printf('%05d', zip::INTEGER) AS zip, city, state FROM shop_cities)
LEFT JOIN region_entries USING (zip)
GROUP BY zip, city, state
