-- The fields of every CSV line after the header.
WITH lines AS (
    SELECT file_name, line_no, kind, rtrim(line_text, chr(13)) AS line,
        CASE kind WHEN 'customers' THEN 10 WHEN 'orderlines' THEN 2 ELSE 4 END AS width
    FROM csv_lines
    WHERE line_no > 1 AND kind IN ('customers', 'orders', 'products', 'orderlines')
), split AS (
    SELECT *, [
        nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)[1:width]
    ] AS f
    FROM lines
    WHERE trim(line, ' ') <> ''
)
SELECT file_name, line_no, kind,
    f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4, f[5] AS f5,
    f[6] AS f6, f[7] AS f7, f[8] AS f8, f[9] AS f9, f[10] AS f10
FROM split
