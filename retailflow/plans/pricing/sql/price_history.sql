-- The changes from one price to another, numbered in order.
-- uses: price_steps
SELECT row_number() OVER (ORDER BY seq) AS id, old_price AS oldPrice, new_price AS newPrice,
    ts, product_id, seq
FROM price_steps
WHERE old_price <> new_price
