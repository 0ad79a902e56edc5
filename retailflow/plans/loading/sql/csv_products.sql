-- The product extract as staged from the CSV lines.
-- uses: stage_csv_extracts
SELECT f1 AS id, f2 AS name, f3 AS price, f4 AS qoh FROM stage_csv_extracts WHERE kind = 'products'
