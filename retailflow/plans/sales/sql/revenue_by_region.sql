-- Orders, buyers and revenue at four levels.
-- uses: located_orders, order_totals
SELECT CASE grouping(state, city, zip)
        WHEN 0 THEN 'zip' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'all' END AS region_level,
    state, city, zip, count(*) AS order_count, count(DISTINCT customer_id) AS buyer_count,
    sum(order_total) AS revenue
FROM located_orders JOIN order_totals USING (order_id, customer_id)
GROUP BY ROLLUP (state, city, zip)
