-- The lines whose product exists, as the edition 'stored'.
SELECT 'stored' AS edition, order_id, product_id, quantity, name, currentprice
FROM shop_order_lines JOIN shop_products ON id = product_id
UNION ALL BY NAME SELECT 'stored' AS edition
