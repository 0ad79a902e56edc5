-- Counts of untidy values for every extract column.
WITH cells AS (
    SELECT 'raw_customers' AS source_table, *
    FROM raw_customers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_products', *
    FROM raw_products UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_orders', *
    FROM raw_orders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_orderlines', *
    FROM raw_orderlines UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), texts AS (
    SELECT *, true AS present, rtrim(cell, chr(13)) AS body FROM cells
), layout (source_table, column_name) AS (
    SELECT 'raw_customers', unnest(['id', 'fn', 'ln', 'ct', 'st', 'zp', 's1', 's2', 'em', 'bd'])
    UNION ALL SELECT 'raw_products', unnest(['id', 'name', 'price', 'qoh'])
    UNION ALL SELECT 'raw_orders', unnest(['oid', 'cid', 'ordered', 'shipped'])
    UNION ALL SELECT 'raw_orderlines', unnest(['oid', 'pid'])
)
SELECT source_table, column_name,
    count(present) AS row_count,
    count(present) - count(cell) AS null_count,
    count(*) FILTER (cell <> body) AS cr_count,
    count(*) FILTER (body = '') AS empty_count,
    count(*) FILTER (regexp_full_match(body, ' +')) AS blank_count,
    count(*) FILTER (regexp_matches(body, '^ | $') AND regexp_matches(body, '[^ ]'))
        AS padded_count,
    count(DISTINCT nullif(body, '')) AS distinct_count,
    max(length(body))::INTEGER AS max_length
FROM layout LEFT JOIN texts USING (source_table, column_name)
GROUP BY ALL
