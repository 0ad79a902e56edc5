-- Each product with its orders and their customers.
-- uses: product_order_entries
SELECT id AS product_id, to_json({
    'product_id': id, 'product_name': name, 'current_price': currentprice::DECIMAL(38, 2),
    'available_quantity': availablequantity,
    'orders': coalesce(list(entry ORDER BY place) FILTER (place IS NOT NULL), [])
})::VARCHAR AS doc
FROM shop_products LEFT JOIN product_order_entries USING (id)
GROUP BY id, name, currentprice, availablequantity
