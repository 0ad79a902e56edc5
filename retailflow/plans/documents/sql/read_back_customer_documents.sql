-- Every located customer's orders and items, as flat rows.
-- uses: printed_customers, order_totals
SELECT c.customer_id, customer_name, printed_address_1, printed_address_2, t.order_id,
    dateplaced AS order_date, dateshipped AS shipping_date, order_total,
    product_id, quantity, name AS product_name
FROM printed_customers c
LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
LEFT JOIN order_totals t ON t.order_id = o.id
LEFT JOIN (shop_order_lines l JOIN shop_products p ON p.id = product_id) ON l.order_id = o.id
WHERE located
