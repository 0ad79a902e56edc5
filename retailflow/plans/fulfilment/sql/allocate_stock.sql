-- Each unshipped line's share of its product's stock.
WITH queued AS (
    SELECT order_id, product_id, quantity, greatest(coalesce(availablequantity, 0), 0) AS stock,
        sum(quantity) OVER (PARTITION BY product_id ORDER BY dateplaced NULLS LAST, order_id)
            AS wanted
    FROM shop_order_lines
    JOIN shop_orders o ON o.id = order_id
    JOIN shop_products p ON p.id = product_id
    WHERE quantity > 0 AND dateshipped IS NULL
), served AS (
    SELECT order_id, product_id, quantity,
        (least(wanted, stock) - least(wanted - quantity, stock))::INTEGER AS allocated
    FROM queued
)
SELECT *, quantity - allocated AS shortfall,
    bool_and(quantity = allocated) OVER (PARTITION BY order_id) AS order_ready
FROM served
