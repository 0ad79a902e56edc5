-- Each product's five most frequent partners.
-- uses: product_links
WITH holding AS (SELECT product_id AS id, count(*) AS baskets FROM shop_order_lines GROUP BY ALL)
SELECT product_id, (row_number() OVER partners)::INTEGER AS rank_no, other_product_id,
    shared_orders, shared_orders / own.baskets AS confidence,
    confidence / (other.baskets / (SELECT count(DISTINCT order_id) FROM shop_order_lines)) AS lift
FROM product_links
JOIN holding own ON own.id = product_id
JOIN holding other ON other.id = other_product_id
WHERE shared_orders >= 2
WINDOW partners AS (PARTITION BY product_id ORDER BY shared_orders DESC, other_product_id)
QUALIFY rank_no <= 5
