-- The sizes of the four collections.
-- uses: export_product_documents, export_customer_documents
-- uses: export_region_documents, export_product_order_documents
WITH docs (collection_name, bytes, entries) AS (
    SELECT 'prod', strlen(doc), json_array_length(doc, 'customers') FROM export_product_documents
    UNION ALL
    SELECT 'cust', strlen(doc), json_array_length(doc, 'orders') FROM export_customer_documents
    UNION ALL
    SELECT 'custom1', strlen(doc), json_array_length(doc, 'customers') FROM export_region_documents
    UNION ALL
    SELECT 'custom2', strlen(doc), json_array_length(doc, 'orders')
    FROM export_product_order_documents
)
SELECT collection_name, count(bytes) AS document_count,
    coalesce(sum(entries), 0)::BIGINT AS entry_count,
    count(*) FILTER (entries = 0) AS empty_documents,
    coalesce(sum(bytes), 0)::BIGINT AS json_bytes, coalesce(max(bytes), 0) AS largest_bytes
FROM (SELECT unnest(['prod', 'cust', 'custom1', 'custom2']) AS collection_name)
LEFT JOIN docs USING (collection_name)
GROUP BY collection_name
