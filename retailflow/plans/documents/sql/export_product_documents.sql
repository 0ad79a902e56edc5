-- Each product with one customer entry per line.
-- uses: printed_customers
WITH entries AS (
    SELECT product_id AS id,
        list({'CustomerID': customer_id, 'CustomerName': customer_name}
            ORDER BY customer_id) AS listed
    FROM shop_order_lines
    JOIN shop_orders o ON o.id = order_id
    JOIN printed_customers USING (customer_id)
    GROUP BY product_id
)
SELECT id AS product_id, to_json({
    'ProductID': id, 'currentPrice': currentprice::DECIMAL(38, 2), 'productName': name,
    'customers': coalesce(listed, [])
})::VARCHAR AS doc
FROM shop_products LEFT JOIN entries USING (id)
