-- The customer extract without trailing carriage returns, with empty fields as nulls.
SELECT nullif(rtrim(COLUMNS(*), chr(13)), '') FROM raw_customers
