-- Each zip's customers, 250 items, empty orders or customers without orders to a page.
-- uses: customer_leaves
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY zip ORDER BY customer_id, order_id, product_id) AS n,
        (n + 249) // 250 AS page
    FROM customer_leaves
), parts AS (
    SELECT zip, page, customer_id, customer_name, email, printed_address_1,
        order_id, dateplaced, dateshipped,
        coalesce(list({'product_id': product_id, 'product_name': name, 'quantity': quantity}
            ORDER BY product_id) FILTER (product_id IS NOT NULL), []) AS items
    FROM placed GROUP BY ALL
), histories AS (
    SELECT zip, page AS sheet, customer_id, customer_name, email, printed_address_1, coalesce(list({
        'order_id': order_id, 'datePlaced': dateplaced, 'dateShipped': dateshipped, 'items': items
    } ORDER BY order_id) FILTER (order_id IS NOT NULL), []) AS history
    FROM parts GROUP BY ALL
), paged AS (
    SELECT zip, city, state, coalesce(sheet, 1)::INTEGER AS page, coalesce(list({
        'customer_id': customer_id, 'customer_name': customer_name, 'email': email,
        'printed_address_1': printed_address_1, 'orders': history
    } ORDER BY customer_id) FILTER (customer_id IS NOT NULL), []) AS listed
    FROM (SELECT printf('%05d', zip::INTEGER) AS zip, city, state FROM shop_cities)
    LEFT JOIN histories USING (zip)
    GROUP BY ALL
)
SELECT zip, page, max(page) OVER (PARTITION BY zip) AS page_count, to_json({
    'zip': zip, 'page': page, 'page_count': page_count, 'city': city, 'state': state,
    'customers': listed
})::VARCHAR AS doc
FROM paged
