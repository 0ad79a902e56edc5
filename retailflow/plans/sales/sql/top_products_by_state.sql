-- Each state's ten products with the highest revenue.
-- uses: located_orders
WITH sold AS (
    SELECT state, product_id, name AS product_name, sum(quantity)::BIGINT AS units,
        sum(currentprice::DECIMAL(38, 2) * quantity) AS revenue
    FROM shop_order_lines JOIN located_orders USING (order_id) JOIN shop_products ON id = product_id
    WHERE quantity IS NOT NULL AND currentprice IS NOT NULL AND state IS NOT NULL
    GROUP BY ALL
)
SELECT state,
    (row_number() OVER (PARTITION BY state ORDER BY revenue DESC, product_id))::INTEGER AS rank_no,
    * EXCLUDE (state)
FROM sold
QUALIFY rank_no <= 10
