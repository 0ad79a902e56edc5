-- Sold units as typed ids, with their cleaned fields and the list of fields that do not fit.
-- uses: clean_units
SELECT u AS fields,
    TRY_CAST(regexp_extract(oid, '^ *(\d+) *$', 1) AS BIGINT) AS order_id,
    TRY_CAST(regexp_extract(pid, '^ *(\d+) *$', 1) AS BIGINT) AS product_id,
    [fault FOR fault IN [
        if(oid IS NOT NULL AND order_id IS NULL, ['oid', oid, 'bad_id'], NULL),
        if(pid IS NOT NULL AND product_id IS NULL, ['pid', pid, 'bad_id'], NULL)
    ] IF fault IS NOT NULL] AS faults
FROM clean_units u
