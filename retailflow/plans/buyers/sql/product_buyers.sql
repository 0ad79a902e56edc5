-- Who bought each product.
-- uses: unchanged_lines AS reported_lines, report_of_lines
SELECT * FROM report_of_lines ORDER BY productID
