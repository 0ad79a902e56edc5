-- The customer documents that the two feeds change.
-- uses: stored_and_changed_items AS edition_items, customer_editions
SELECT customer_id, doc FROM customer_editions WHERE edition = 'changed'
EXCEPT
SELECT customer_id, doc FROM customer_editions WHERE edition = 'stored'
