-- The sets of two to four products in ten or more orders.
WITH twos AS (
    SELECT order_id, [a.product_id, b.product_id] AS ids
    FROM shop_order_lines a JOIN shop_order_lines b USING (order_id)
    WHERE b.product_id > a.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= 10
), threes AS (
    SELECT order_id, list_append(twos.ids, product_id) AS ids
    FROM twos JOIN shop_order_lines USING (order_id)
    WHERE product_id > twos.ids[2]
    QUALIFY count(*) OVER (PARTITION BY twos.ids, product_id) >= 10
), fours AS (
    SELECT order_id, list_append(threes.ids, product_id) AS ids
    FROM threes JOIN shop_order_lines USING (order_id)
    WHERE product_id > threes.ids[3]
    QUALIFY count(*) OVER (PARTITION BY threes.ids, product_id) >= 10
)
SELECT ids[1] AS product_1, ids[2] AS product_2, ids[3] AS product_3, ids[4] AS product_4,
    len(ids)::INTEGER AS set_size, count(*) AS order_count
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY ids
