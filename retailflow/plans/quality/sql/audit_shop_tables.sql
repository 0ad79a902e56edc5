-- The number of rows of the typed tables with each problem. Their keys are taken to be sound.
WITH findings AS (
    SELECT unnest([
        ('too_long', 'cities.city', length(city) > 32),
        ('too_long', 'cities.state', length(state) > 4)
    ]) AS finding FROM shop_cities
    UNION ALL SELECT unnest([
        ('too_long', 'customers.firstName', length(firstname) > 32),
        ('too_long', 'customers.lastName', length(lastname) > 30),
        ('too_long', 'customers.email', length(email) > 128),
        ('too_long', 'customers.address1', length(address1) > 100),
        ('too_long', 'customers.address2', length(address2) > 50),
        ('orphan', 'customers.zip', c.zip IS NOT NULL AND z.zip IS NULL)
    ]) FROM shop_customers c LEFT JOIN shop_cities z ON z.zip = c.zip
    UNION ALL SELECT unnest([
        ('too_long', 'products.name', length(name) > 128),
        ('no_price', 'products.currentPrice', coalesce(currentprice, 0) <= 0),
        ('negative_stock', 'products.availableQuantity', availablequantity < 0)
    ]) FROM shop_products
    UNION ALL SELECT unnest([
        ('undated', 'orders.datePlaced', dateplaced IS NULL),
        ('shipped_before_placed', 'orders.dateShipped', dateshipped < dateplaced),
        ('orphan', 'orders.customer_id', customer_id IS NOT NULL AND c.id IS NULL)
    ]) FROM shop_orders LEFT JOIN shop_customers c ON c.id = customer_id
    UNION ALL SELECT unnest([
        ('no_units', 'order_lines.quantity', coalesce(quantity, 0) <= 0),
        ('orphan', 'order_lines.order_id', order_id NOT IN (SELECT id FROM shop_orders)),
        ('orphan', 'order_lines.product_id', product_id NOT IN (SELECT id FROM shop_products))
    ]) FROM shop_order_lines
)
SELECT finding[1] AS problem, finding[2] AS location, count(*) AS row_count
FROM findings
WHERE finding[3]
GROUP BY ALL
