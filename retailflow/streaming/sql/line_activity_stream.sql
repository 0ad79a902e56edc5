-- Inserts and deletes per product and hour.
SELECT product_id, date_trunc('hour', ts) AS hour_start,
    count(*) FILTER (op = 'insert') AS insert_count,
    count(*) FILTER (op = 'delete') AS delete_count,
    coalesce(sum(quantity) FILTER (op = 'insert'), 0)::BIGINT AS inserted_units
FROM (SELECT DISTINCT * FROM line_changes)
WHERE op IN ('insert', 'delete') AND product_id IS NOT NULL
GROUP BY ALL
