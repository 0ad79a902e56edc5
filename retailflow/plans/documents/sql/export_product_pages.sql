-- Each product with one customer entry per line, 250 to a page.
-- uses: printed_customers
WITH entries AS (
    SELECT product_id AS id, {'CustomerID': customer_id, 'CustomerName': customer_name} AS entry,
        row_number() OVER (PARTITION BY product_id ORDER BY customer_id) AS place
    FROM shop_order_lines
    JOIN shop_orders o ON o.id = order_id
    JOIN printed_customers USING (customer_id)
), paged AS (
    SELECT p.*, coalesce((place + 249) // 250, 1)::INTEGER AS page,
        coalesce(list(entry ORDER BY place) FILTER (place IS NOT NULL), []) AS listed
    FROM shop_products p LEFT JOIN entries USING (id)
    GROUP BY ALL
)
SELECT id AS product_id, page, max(page) OVER (PARTITION BY id) AS page_count, to_json({
    'ProductID': id, 'page': page, 'page_count': page_count,
    'currentPrice': currentprice::DECIMAL(38, 2), 'productName': name, 'customers': listed
})::VARCHAR AS doc
FROM paged
