-- The customers who ordered before October 2024, and whether they did in the 90 days after.
SELECT customer_id, count(*) FILTER (dateplaced < '2024-10-01') AS past_orders,
    bool_or(dateplaced - DATE '2024-10-01' BETWEEN 0 AND 89) AS ordered_again
FROM shop_orders
WHERE customer_id IN (SELECT id FROM shop_customers)
GROUP BY customer_id
HAVING past_orders > 0
