-- Each product with its orders, 250 to a page.
-- uses: product_order_entries
WITH paged AS (
    SELECT p.*, coalesce((place + 249) // 250, 1)::INTEGER AS page,
        coalesce(list(entry ORDER BY place) FILTER (place IS NOT NULL), []) AS listed
    FROM shop_products p LEFT JOIN product_order_entries USING (id)
    GROUP BY ALL
)
SELECT id AS product_id, page, max(page) OVER (PARTITION BY id) AS page_count, to_json({
    'product_id': id, 'page': page, 'page_count': page_count, 'product_name': name,
    'current_price': currentprice::DECIMAL(38, 2), 'available_quantity': availablequantity,
    'orders': listed
})::VARCHAR AS doc
FROM paged
