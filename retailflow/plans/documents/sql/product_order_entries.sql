-- Each line of a located order as an entry of its product's document.
-- uses: located_orders
SELECT product_id AS id, row_number() OVER (PARTITION BY product_id ORDER BY order_id) AS place, {
    'order_id': order_id, 'datePlaced': dateplaced, 'dateShipped': dateshipped,
    'quantity': quantity,
    'customer': {
        'customer_id': customer_id, 'customer_name': customer_name, 'email': email,
        'city': city, 'state': state
    }
} AS entry
FROM shop_order_lines JOIN located_orders USING (order_id)
