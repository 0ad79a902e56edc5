-- Each collection's ten documents with the most objects nested in them, counted in the JSON itself.
-- uses: export_product_documents, export_customer_documents
-- uses: export_region_documents, export_product_order_documents
WITH docs (collection_name, document_key, doc) AS (
    SELECT 'prod', * FROM export_product_documents
    UNION ALL SELECT 'cust', * FROM export_customer_documents
    UNION ALL SELECT 'custom1', zip::BIGINT, doc FROM export_region_documents
    UNION ALL SELECT 'custom2', * FROM export_product_order_documents
), counted AS (
    SELECT *, len(string_split(regexp_replace(doc, '"([^"\\]|\\.)*"', '', 'g'), '{')) - 2
        AS nested_objects
    FROM docs
)
SELECT collection_name, (row_number() OVER by_size)::INTEGER AS rank_no, document_key,
    nested_objects
FROM counted
WHERE nested_objects > 0
WINDOW by_size AS (PARTITION BY collection_name ORDER BY nested_objects DESC, document_key)
QUALIFY rank_no <= 10
