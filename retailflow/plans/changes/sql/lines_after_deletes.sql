-- The order lines after only the deletes of the feed.
SELECT order_id, product_id FROM shop_order_lines
EXCEPT
SELECT order_id, product_id FROM line_changes WHERE op = 'delete'
