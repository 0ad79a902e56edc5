-- Every customer row with its outcome.
-- uses: typed_customers
WITH keyed AS (
    SELECT *, CASE
        WHEN faults <> [] THEN 'bad_value'
        WHEN count(id) OVER (PARTITION BY id, faults = []) > 1 THEN 'repeated_key' END AS fault
    FROM typed_customers
), disputed AS (
    SELECT zip FROM keyed WHERE fault IS NULL
    GROUP BY zip HAVING count(DISTINCT (fields.ct, fields.st)) > 1
)
SELECT *, coalesce(fault, if(zip IN (FROM disputed), 'zip_conflict', 'loaded')) AS outcome
FROM keyed
