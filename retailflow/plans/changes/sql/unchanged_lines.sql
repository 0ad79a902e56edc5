-- The order lines before any change.
SELECT * FROM shop_order_lines
