-- Every order's items and total after both feeds.
-- uses: merge_line_changes, merge_product_updates
SELECT o.id AS order_id, count(p.id) AS item_count,
    sum(currentPrice::DECIMAL(38, 2) * quantity) AS order_total
FROM shop_orders o
LEFT JOIN merge_line_changes l ON l.order_id = o.id
LEFT JOIN merge_product_updates p ON p.id = l.product_id
GROUP BY o.id
