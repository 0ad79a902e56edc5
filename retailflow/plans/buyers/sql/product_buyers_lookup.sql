-- The report rows of the products in the 20 latest line changes.
-- uses: product_buyers
WITH latest AS (SELECT DISTINCT seq, product_id FROM line_changes ORDER BY seq DESC LIMIT 20)
SELECT * FROM product_buyers WHERE productID IN (SELECT product_id FROM latest)
