-- Product rows as typed values, with their cleaned fields and the list of fields that do not fit.
-- uses: clean_products
WITH typed AS (
    SELECT p AS fields,
        TRY_CAST(regexp_extract(p.id, '^ *(\d+) *$', 1) AS BIGINT) AS id,
        regexp_replace(price, '[$,]', '', 'g') AS amount,
        round(TRY_CAST(
            regexp_extract(amount, '^ *([+-]?(\d+|\d+\.\d{0,3}|\.\d{1,3}))\d*? *$', 1)
            AS DECIMAL(38, 3)
        ), 2) AS rounded,
        if(abs(rounded) < 10000, rounded, NULL)::DECIMAL(6, 2) AS currentPrice,
        TRY_CAST(regexp_extract(qoh, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS availableQuantity,
        array_to_string([coalesce(v, '') FOR v IN [name, price, qoh]], '|') AS details
    FROM clean_products p
)
SELECT *, [fault FOR fault IN [
    if(fields.id IS NOT NULL AND id IS NULL, ['id', fields.id, 'bad_id'], NULL),
    if(length(fields.name) > 128, ['name', fields.name, 'too_long'], NULL),
    if(amount <> '' AND currentPrice IS NULL, ['price', fields.price, 'bad_price'], NULL),
    if(fields.qoh IS NOT NULL AND availableQuantity IS NULL, ['qoh', fields.qoh, 'bad_count'], NULL)
] IF fault IS NOT NULL] AS faults
FROM typed
