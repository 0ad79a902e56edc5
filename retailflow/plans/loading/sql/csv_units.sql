-- The extract of sold units as staged from the CSV lines.
-- uses: stage_csv_extracts
SELECT f1 AS oid, f2 AS pid FROM stage_csv_extracts WHERE kind = 'orderlines'
