-- The products after the feed.
WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS updates
    FROM (SELECT DISTINCT * FROM product_updates)
    QUALIFY seq = max(seq) OVER (PARTITION BY product_id)
)
SELECT id,
    if(seq IS NULL, p.name, u.name) AS name,
    if(seq IS NULL, p.currentprice, u.price) AS currentPrice,
    if(seq IS NULL, p.availablequantity, u.stock) AS availableQuantity,
    seq AS last_seq,
    coalesce(updates, 0) AS update_count
FROM shop_products p LEFT JOIN latest u ON u.product_id = p.id
