-- The report, the price history and the refused line changes after both feeds.
-- uses: buyers_stream, merge_product_updates, price_history, validate_line_changes
SELECT record_kind, product_id, seq, stored_name, live_name, customers, log_id, oldPrice, newPrice,
    ts, order_id, verdict
FROM (
    SELECT 'report' AS record_kind, id AS product_id, productName AS stored_name, name AS live_name,
        customers
    FROM buyers_stream JOIN merge_product_updates ON id = productID
    UNION ALL BY NAME
    SELECT 'price' AS record_kind, id AS log_id, * FROM price_history
    UNION ALL BY NAME
    SELECT 'refused' AS record_kind, *
    FROM validate_line_changes JOIN (SELECT DISTINCT seq, ts FROM line_changes) USING (seq)
    WHERE verdict <> 'applied'
)
