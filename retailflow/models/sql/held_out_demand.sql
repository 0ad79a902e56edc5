-- Every product's true demand in the last three months of 2024.
WITH months AS (
    SELECT id AS product_id, make_date(2024, unnest([10, 11, 12]), 1) AS month_start
    FROM shop_products
), sold AS (
    SELECT product_id, date_trunc('month', dateplaced)::DATE AS month_start, quantity
    FROM shop_order_lines JOIN shop_orders ON id = order_id
    WHERE quantity > 0
)
SELECT product_id, month_start, coalesce(sum(quantity), 0)::BIGINT AS actual_units
FROM months LEFT JOIN sold USING (product_id, month_start)
GROUP BY ALL
