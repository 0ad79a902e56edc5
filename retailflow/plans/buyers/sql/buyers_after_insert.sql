-- The report after the inserts, marking the products that gained a line.
-- uses: lines_after_inserts AS reported_lines, report_of_lines
WITH gained AS (FROM reported_lines ANTI JOIN shop_order_lines USING (order_id, product_id))
SELECT *, productID IN (SELECT product_id FROM gained) AS refreshed FROM report_of_lines
