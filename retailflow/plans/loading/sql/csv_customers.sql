-- The customer extract as staged from the CSV lines.
-- uses: stage_csv_extracts
SELECT f1 AS id, f2 AS fn, f3 AS ln, f4 AS ct, f5 AS st,
    f6 AS zp, f7 AS s1, f8 AS s2, f9 AS em, f10 AS bd
FROM stage_csv_extracts WHERE kind = 'customers'
