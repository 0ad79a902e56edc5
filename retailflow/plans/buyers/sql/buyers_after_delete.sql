-- The report after the deletes, marking the products that lost a line.
-- uses: lines_after_deletes AS reported_lines, report_of_lines
WITH lost AS (FROM shop_order_lines ANTI JOIN reported_lines USING (order_id, product_id))
SELECT *, productID IN (SELECT product_id FROM lost) AS refreshed FROM report_of_lines
