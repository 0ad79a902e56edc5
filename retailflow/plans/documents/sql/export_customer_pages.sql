-- Each located customer's orders, 250 items or empty orders to a page.
-- uses: customer_leaves, printed_customers
WITH placed AS (
    SELECT *, ((row_number() OVER (PARTITION BY customer_id ORDER BY order_id, product_id) + 249)
        // 250)::INTEGER AS page
    FROM customer_leaves WHERE located
), parts AS (
    SELECT customer_id, page, order_id, total, dateplaced, dateshipped,
        coalesce(list({'ProductID': product_id, 'Quantity': quantity, 'ProductName': name}
            ORDER BY product_id) FILTER (product_id IS NOT NULL), []) AS items
    FROM placed GROUP BY ALL
), paged AS (
    SELECT customer_id, page, coalesce(list({
        'order_id': order_id, 'order_total': total, 'order_date': dateplaced,
        'shipping_date': dateshipped, 'items': items
    } ORDER BY order_id) FILTER (order_id IS NOT NULL), []) AS listed
    FROM parts GROUP BY ALL
)
SELECT customer_id, page, max(page) OVER (PARTITION BY customer_id) AS page_count, to_json({
    'customer_id': customer_id, 'page': page, 'page_count': page_count,
    'customer_name': customer_name, 'printed_address_1': printed_address_1,
    'printed_address_2': printed_address_2, 'email': email, 'birthdate': birthdate, 'orders': listed
})::VARCHAR AS doc
FROM paged JOIN printed_customers USING (customer_id)
