-- Every product row with its outcome and its id, given or generated.
-- uses: typed_products
SELECT *, CASE
        WHEN faults <> [] THEN 'bad_value'
        WHEN count(id) OVER (PARTITION BY id, faults = []) > 1 THEN 'repeated_key'
        ELSE 'loaded' END AS outcome,
    coalesce(id, coalesce(max(id) OVER (), 0)
        + row_number() OVER (PARTITION BY fields.id IS NULL ORDER BY details)) AS final_id
FROM typed_products
