-- The reachable past buyers of the products that end up cheaper and in stock.
-- uses: merge_product_updates
WITH candidates AS (
    SELECT product_id, customer_id, email, count(*) AS order_count, max(dateplaced) AS last_ordered,
        p.currentprice AS old_price, m.currentPrice AS new_price
    FROM shop_order_lines
    JOIN shop_products p ON p.id = product_id
    JOIN merge_product_updates m ON m.id = product_id
    JOIN shop_orders o ON o.id = order_id
    JOIN shop_customers c ON c.id = customer_id
    WHERE m.currentPrice < p.currentprice AND m.availableQuantity > 0 AND trim(email, ' ') <> ''
    GROUP BY ALL
)
SELECT product_id, (row_number() OVER loyalty)::INTEGER AS rank_no, * EXCLUDE (product_id)
FROM candidates
WINDOW loyalty AS (
    PARTITION BY product_id ORDER BY order_count DESC, last_ordered DESC NULLS LAST, customer_id
)
