-- The stored customers merged with the delivered ones whose rows agree.
-- uses: load_customers
WITH agreed AS (
    FROM (SELECT DISTINCT * FROM load_customers) QUALIFY count(id) OVER (PARTITION BY id) = 1
)
SELECT d.* REPLACE (s.phone AS phone), CASE
    WHEN s.id IS NULL THEN 'inserted'
    WHEN (d.firstName, d.lastName, d.email, d.address1, d.address2, d.birthdate, d.zip)
        IS DISTINCT FROM
        (s.firstname, s.lastname, s.email, s.address1, s.address2, s.birthdate, s.zip)
        THEN 'updated'
    ELSE 'unchanged' END AS change_kind
FROM agreed d LEFT JOIN shop_customers s ON s.id = d.id
UNION ALL
SELECT *, 'unchanged' FROM shop_customers ANTI JOIN agreed USING (id)
