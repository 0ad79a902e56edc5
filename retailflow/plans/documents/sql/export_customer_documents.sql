-- Each located customer with orders, totals and items.
-- uses: stored_items AS edition_items, customer_editions
SELECT customer_id, doc FROM customer_editions
