-- Order rows as typed values, with their cleaned fields and the list of fields that do not fit.
-- uses: clean_orders, date_readings
WITH typed AS (
    SELECT o AS fields,
        TRY_CAST(regexp_extract(oid, '^ *(\d+) *$', 1) AS BIGINT) AS id,
        TRY_CAST(regexp_extract(cid, '^ *(\d+) *$', 1) AS BIGINT) AS customer_id,
        placed.parsed AS datePlaced, placed.impossible AS never_placed,
        sent.parsed AS dateShipped, sent.impossible AS never_sent,
        array_to_string([coalesce(v, '') FOR v IN [cid, ordered, shipped]], '|') AS details
    FROM clean_orders o
    LEFT JOIN date_readings placed ON placed.written = o.ordered
    LEFT JOIN date_readings sent ON sent.written = o.shipped
)
SELECT *, [fault FOR fault IN [
    if(fields.oid IS NOT NULL AND id IS NULL, ['oid', fields.oid, 'bad_id'], NULL),
    if(fields.cid IS NOT NULL AND customer_id IS NULL, ['cid', fields.cid, 'bad_id'], NULL),
    if(never_placed, ['ordered', fields.ordered, 'bad_date'], NULL),
    if(never_sent, ['shipped', fields.shipped, 'bad_date'], NULL)
] IF fault IS NOT NULL] AS faults
FROM typed
