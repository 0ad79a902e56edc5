-- Each customer as an entry of a region document.
-- uses: printed_customers
WITH contents AS (
    SELECT order_id, list({'product_id': product_id, 'product_name': name, 'quantity': quantity}
        ORDER BY product_id) AS items
    FROM shop_order_lines JOIN shop_products ON id = product_id
    GROUP BY order_id
), histories AS (
    SELECT customer_id, list({
        'order_id': id, 'datePlaced': dateplaced, 'dateShipped': dateshipped,
        'items': coalesce(items, [])
    } ORDER BY id) AS listed
    FROM shop_orders LEFT JOIN contents ON order_id = id
    GROUP BY customer_id
)
SELECT zip, row_number() OVER (PARTITION BY zip ORDER BY customer_id) AS place, {
    'customer_id': customer_id, 'customer_name': customer_name, 'email': email,
    'printed_address_1': printed_address_1, 'orders': coalesce(listed, [])
} AS entry
FROM printed_customers LEFT JOIN histories USING (customer_id)
