-- The distinct places of the customer extract.
-- uses: typed_customers
SELECT DISTINCT zip, fields.ct AS city, fields.st AS state
FROM typed_customers
WHERE zip IS NOT NULL
