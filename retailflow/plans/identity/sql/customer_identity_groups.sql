-- Each customer's group: the smallest id that a chain of shared traits reaches.
WITH RECURSIVE people AS (
    SELECT id, birthdate, nullif(lower(trim(email, ' ')), '') AS email,
        nullif(lower(trim(firstname, ' ')), '') AS firstname,
        nullif(lower(trim(lastname, ' ')), '') AS lastname
    FROM shop_customers
), links AS (
    SELECT a.id, b.id AS other FROM people a JOIN people b USING (email)
    UNION SELECT a.id, b.id FROM people a JOIN people b USING (firstname, lastname, birthdate)
), reached (id, origin) AS (
    SELECT id, id FROM people
    UNION SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT id AS customer_id, min(origin) AS group_id,
    count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY id
