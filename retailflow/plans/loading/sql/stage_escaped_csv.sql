-- Writing the customer extract to escaped CSV files and staging them only cleans it.
-- uses: clean_customers
SELECT * FROM clean_customers
