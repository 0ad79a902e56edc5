-- Customer rows as typed values, with their cleaned fields and the list of fields that do not fit.
-- uses: clean_customers, date_readings
WITH typed AS (
    SELECT c AS fields,
        TRY_CAST(regexp_extract(c.id, '^ *(\d+) *$', 1) AS BIGINT) AS id,
        TRY_CAST(TRY_CAST(regexp_extract(zp, '^ *(\d+) *$', 1) AS BIGINT) AS DECIMAL(5, 0)) AS zip,
        parsed AS birthdate, impossible,
        array_to_string([coalesce(v, '') FOR v IN [fn, ln, ct, st, zp, s1, s2, em, bd]], '|')
            AS details
    FROM clean_customers c LEFT JOIN date_readings ON written = bd
)
SELECT *, [fault FOR fault IN [
    if(fields.id IS NOT NULL AND id IS NULL, ['id', fields.id, 'bad_id'], NULL),
    if(length(fields.fn) > 32, ['fn', fields.fn, 'too_long'], NULL),
    if(length(fields.ln) > 30, ['ln', fields.ln, 'too_long'], NULL),
    if(length(fields.ct) > 32, ['ct', fields.ct, 'too_long'], NULL),
    if(length(fields.st) > 4, ['st', fields.st, 'too_long'], NULL),
    if(fields.zp IS NOT NULL AND zip IS NULL, ['zp', fields.zp, 'bad_zip'], NULL),
    if(length(fields.s1) > 100, ['s1', fields.s1, 'too_long'], NULL),
    if(length(fields.s2) > 50, ['s2', fields.s2, 'too_long'], NULL),
    if(length(fields.em) > 128, ['em', fields.em, 'too_long'], NULL),
    if(impossible, ['bd', fields.bd, 'bad_date'], NULL)
] IF fault IS NOT NULL] AS faults
FROM typed
