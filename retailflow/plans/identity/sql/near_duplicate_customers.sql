-- The pairs in one zip whose names are equal after their first difference, if they have one.
WITH people AS (
    SELECT id, zip, birthdate, lower(trim(firstname, ' ') || ' ' || trim(lastname, ' ')) AS name
    FROM shop_customers
), pairs AS (
    SELECT a.id AS customer_a, b.id AS customer_b, a.name AS x, b.name AS y,
        coalesce(a.birthdate = b.birthdate, false) AS same_birthdate,
        greatest(length(x), length(y)) AS longer,
        list_min([n FOR n IN range(1, longer + 1) IF x[n] <> y[n]]) AS first_difference
    FROM people a JOIN people b ON a.zip = b.zip AND a.id < b.id
    WHERE abs(length(a.name) - length(b.name)) <= 1
)
SELECT customer_a, customer_b, (x <> y)::INTEGER AS edits, same_birthdate
FROM pairs
WHERE x = y OR right(x, longer - first_difference) = right(y, longer - first_difference)
