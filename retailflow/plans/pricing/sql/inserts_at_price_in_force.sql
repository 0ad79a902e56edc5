-- Every requested line of an existing product at the price of its moment and at the latest price.
-- uses: merge_product_updates
WITH inserts AS (
    SELECT c.seq, c.product_id, c.quantity, count(u.seq) AS earlier_updates,
        arg_max_null(u.price, u.seq) AS updated_price
    FROM line_changes c LEFT JOIN product_updates u ON u.product_id = c.product_id AND u.ts <= c.ts
    WHERE op = 'insert'
    GROUP BY ALL
)
SELECT seq, product_id,
    if(earlier_updates = 0, p.currentprice, updated_price) AS price_then,
    m.currentPrice AS price_latest,
    price_then::DECIMAL(38, 2) * quantity AS amount_then,
    price_latest::DECIMAL(38, 2) * quantity AS amount_latest
FROM inserts
JOIN shop_products p ON p.id = product_id
JOIN merge_product_updates m ON m.id = product_id
