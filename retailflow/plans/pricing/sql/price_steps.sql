-- Every update of an existing product with the price before it.
SELECT seq, product_id, ts, price AS new_price,
    if(row_number() OVER timeline = 1, currentprice, lag(price) OVER timeline) AS old_price
FROM (SELECT DISTINCT * FROM product_updates) JOIN shop_products ON id = product_id
WINDOW timeline AS (PARTITION BY product_id ORDER BY seq)
