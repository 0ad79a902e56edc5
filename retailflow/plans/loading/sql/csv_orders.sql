-- The order extract as staged from the CSV lines.
-- uses: stage_csv_extracts
SELECT f1 AS oid, f2 AS cid, f3 AS ordered, f4 AS shipped
FROM stage_csv_extracts WHERE kind = 'orders'
