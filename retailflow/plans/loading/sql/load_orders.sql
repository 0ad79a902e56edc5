-- One typed row per row of the order extract.
-- uses: typed_orders
SELECT id, datePlaced, dateShipped, customer_id FROM typed_orders
