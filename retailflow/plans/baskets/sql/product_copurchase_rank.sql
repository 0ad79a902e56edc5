-- Ten iterations of weighted PageRank over the links between products.
-- uses: product_links
WITH RECURSIVE nodes AS (
    SELECT product_id, count(*) AS neighbour_count, sum(shared_orders) AS weight,
        1 / count(*) OVER () AS even_score
    FROM product_links
    GROUP BY product_id
), scores (iteration, product_id, score) AS (
    SELECT 0, product_id, even_score FROM nodes
    UNION ALL
    SELECT iteration + 1, other_product_id,
        0.15 * max(even_score) + 0.85 * sum(score * shared_orders / weight)
    FROM scores JOIN nodes USING (product_id) JOIN product_links USING (product_id)
    WHERE iteration < 10
    GROUP BY iteration, other_product_id
)
SELECT product_id, neighbour_count, score
FROM scores JOIN nodes USING (product_id)
WHERE iteration = 10
