-- Each located customer's document, once per edition in the table provided as edition_items.
-- uses: printed_customers
WITH editions AS (
    SELECT DISTINCT edition FROM edition_items
), contents AS (
    SELECT edition, order_id AS id, sum(currentprice::DECIMAL(38, 2) * quantity) AS total,
        list({'ProductID': product_id, 'Quantity': quantity, 'ProductName': name}
            ORDER BY product_id) AS items
    FROM edition_items
    GROUP BY ALL
), histories AS (
    SELECT edition, customer_id, list({
        'order_id': id, 'order_total': total, 'order_date': dateplaced,
        'shipping_date': dateshipped, 'items': coalesce(items, [])
    } ORDER BY id) AS listed
    FROM (FROM shop_orders, editions) LEFT JOIN contents USING (edition, id)
    GROUP BY ALL
)
SELECT edition, customer_id, to_json({
    'customer_id': customer_id, 'customer_name': customer_name,
    'printed_address_1': printed_address_1, 'printed_address_2': printed_address_2,
    'email': email, 'birthdate': birthdate, 'orders': coalesce(listed, [])
})::VARCHAR AS doc
FROM (FROM printed_customers, editions) LEFT JOIN histories USING (edition, customer_id)
WHERE located
