-- The units of each order and product.
-- uses: typed_units
SELECT order_id, product_id, count(*)::INTEGER AS quantity
FROM typed_units
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
