-- Every customer with printed name and address, and whether the zip is a known one.
SELECT id AS customer_id, email, birthdate, city, state, z.zip IS NOT NULL AS located,
    printf('%05d', c.zip::INTEGER) AS zip,
    firstname || ' ' || lastname AS customer_name,
    address1 || if(trim(address2, ' ') <> '', ' #' || address2, '') AS printed_address_1,
    city || ', ' || state || printf('   %05d', c.zip::INTEGER) AS printed_address_2
FROM shop_customers c LEFT JOIN shop_cities z ON z.zip = c.zip
