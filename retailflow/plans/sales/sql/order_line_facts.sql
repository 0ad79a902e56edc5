-- Every line with its product, order, customer and place.
-- uses: printed_customers
SELECT order_id, product_id, quantity, name AS product_name,
    currentprice::DECIMAL(38, 2) * quantity AS amount,
    dateplaced AS date_placed, dateshipped AS date_shipped,
    date_trunc('month', dateplaced)::DATE AS order_month,
    customer_id, customer_name, zip, city, state
FROM shop_order_lines
LEFT JOIN shop_products p ON p.id = product_id
LEFT JOIN shop_orders o ON o.id = order_id
LEFT JOIN printed_customers USING (customer_id)
