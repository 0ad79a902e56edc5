-- The report of the rows that a screened load accepts.
-- uses: screened_customers, screened_products, screened_orders, screened_units
WITH buyers AS (
    SELECT DISTINCT product_id, c.id, c.id || ' ' || c.fields.fn || ' ' || c.fields.ln AS label
    FROM screened_units u
    JOIN screened_orders o ON o.id = u.order_id
    JOIN screened_customers c ON c.id = o.customer_id
    WHERE u.outcome = 'loaded' AND o.outcome = 'loaded' AND c.outcome = 'loaded'
)
SELECT final_id AS productID, fields.name AS productName,
    coalesce(string_agg(label, ', ' ORDER BY buyers.id), '') AS customers
FROM screened_products LEFT JOIN buyers ON product_id = final_id
WHERE outcome = 'loaded'
GROUP BY ALL
