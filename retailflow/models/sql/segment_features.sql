-- Recency, frequency and spending of every customer with dated orders.
-- uses: order_totals
SELECT t.customer_id,
    ((SELECT max(dateplaced) FROM shop_orders) - max(dateplaced))::INTEGER AS recency_days,
    count(*) AS order_count, greatest(coalesce(sum(order_total), 0), 0) AS spend
FROM order_totals t JOIN shop_orders ON id = order_id
WHERE dateplaced IS NOT NULL AND t.customer_id IN (SELECT id FROM shop_customers)
GROUP BY t.customer_id
