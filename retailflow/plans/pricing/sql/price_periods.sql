-- The periods between price changes, where no price counts as a price.
-- uses: price_steps
SELECT product_id, (row_number() OVER timeline)::INTEGER AS period_no, price,
    ts AS valid_from, lead(ts) OVER timeline AS valid_to
FROM (
    SELECT product_id, seq, ts, new_price AS price
    FROM price_steps WHERE old_price IS DISTINCT FROM new_price
    UNION ALL SELECT id, NULL, NULL, currentprice FROM shop_products
)
WINDOW timeline AS (PARTITION BY product_id ORDER BY seq NULLS FIRST)
