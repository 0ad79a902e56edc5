-- One typed row per row of the product extract.
-- uses: typed_products
SELECT id, fields.name AS name, currentPrice, availableQuantity FROM typed_products
