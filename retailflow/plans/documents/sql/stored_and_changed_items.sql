-- The stored items, and the items after both feeds as the edition 'changed'.
-- uses: stored_items, merge_line_changes, merge_product_updates
FROM stored_items
UNION ALL BY NAME
SELECT 'changed' AS edition, order_id, product_id, quantity, name, currentPrice AS currentprice
FROM merge_line_changes JOIN merge_product_updates ON id = product_id
UNION ALL BY NAME SELECT 'changed' AS edition
