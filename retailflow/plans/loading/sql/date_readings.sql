-- Every distinct date text with its shape, the day it names, and whether that day is impossible.
-- uses: clean_customers, clean_orders
WITH texts AS (
    SELECT bd AS written FROM clean_customers
    UNION SELECT ordered FROM clean_orders
    UNION SELECT shipped FROM clean_orders
), shaped AS (
    SELECT written, CASE
        WHEN written IS NULL THEN 'missing'
        WHEN written IN ('0000-00-00', '00/00/0000') THEN 'placeholder'
        WHEN regexp_full_match(written, '\d{4}-\d\d?-\d\d?') THEN 'ymd_dash'
        WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4}') THEN 'mdy_slash'
        WHEN regexp_full_match(written, '\d\d?-\d\d?-\d{4}') THEN 'mdy_dash'
        ELSE 'other' END AS shape,
        shape IN ('ymd_dash', 'mdy_slash', 'mdy_dash') AS is_date,
        TRY_CAST(regexp_extract_all(written, '\d+') AS INTEGER[]) AS n
    FROM texts
), ordered AS (
    SELECT *, if(shape = 'ymd_dash', n, [n[3], n[1], n[2]]) AS ymd FROM shaped
)
SELECT written, shape,
    CASE WHEN is_date AND ymd[1] > 0 THEN try(make_date(ymd[1], ymd[2], ymd[3])) END AS parsed,
    is_date AND parsed IS NULL AS impossible
FROM ordered
