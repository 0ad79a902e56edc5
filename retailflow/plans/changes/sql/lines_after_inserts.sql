-- The order lines after only the inserts of the feed.
SELECT order_id, product_id FROM shop_order_lines
UNION
SELECT order_id, product_id FROM line_changes
WHERE op = 'insert'
    AND order_id IN (SELECT id FROM shop_orders) AND product_id IN (SELECT id FROM shop_products)
