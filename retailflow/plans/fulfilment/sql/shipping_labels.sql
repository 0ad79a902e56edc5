-- The labels of the unshipped orders.
-- uses: located_orders
SELECT order_id, customer_id, row_number() OVER (ORDER BY zip, customer_id, order_id) AS label_no,
    customer_name, printed_address_1, printed_address_2,
    (customer_name || printed_address_1 || printed_address_2) IS NOT NULL AS printable
FROM located_orders
WHERE dateshipped IS NULL
