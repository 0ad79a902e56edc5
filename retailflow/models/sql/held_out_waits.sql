-- The true waits of the orders placed from July 2024 on.
SELECT id AS order_id,
    if(dateshipped >= dateplaced, dateshipped - dateplaced, NULL)::INTEGER AS actual_days
FROM shop_orders
WHERE dateplaced >= '2024-07-01'
