-- The orders without customer, known zip or items.
-- uses: printed_customers, order_totals
SELECT order_id, customer_id, CASE
        WHEN located IS NULL THEN 'no_customer'
        WHEN NOT located THEN 'no_zip'
        WHEN item_count = 0 THEN 'no_items' END AS reason,
    item_count, order_total
FROM order_totals LEFT JOIN printed_customers USING (customer_id)
WHERE reason IS NOT NULL
