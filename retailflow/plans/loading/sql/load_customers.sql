-- One typed row per row of the customer extract.
-- uses: typed_customers
SELECT id, fields.fn AS firstName, fields.ln AS lastName, fields.em AS email,
    fields.s1 AS address1, fields.s2 AS address2, NULL::VARCHAR AS phone, birthdate, zip
FROM typed_customers
