WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents
), windows AS (
    SELECT row_no, place, string_agg(word, ' ') OVER eight AS passage, count(*) OVER eight AS size
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW eight AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeats AS (
    SELECT row_no, place FROM windows WHERE size = 8
    QUALIFY count(*) OVER (PARTITION BY row_no, passage) > 1
), covered AS (
    SELECT row_no, count(DISTINCT inside) AS n
    FROM (SELECT row_no, unnest(range(place, place + 8)) AS inside FROM repeats)
    GROUP BY row_no
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len(regexp_extract_all(body, '[^\p{L}\p{M}\x20\x09-\x0D]')) AS n_non_letters,
        len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        len(regexp_extract_all(body, '(?i)\b(?:asshole|bastard|bitch|clown|cretin|disgusting|'
            || 'dumbass|idiot|imbecile|jerk|loser|moron|pathetic|scum|stupid|trash|worthless)\b'))
            AS n_insults
    FROM texts LEFT JOIN covered USING (row_no)
), ledger AS (
    SELECT *, (n_words < 20)::BIGINT
        + 2 * (n_repeat_words > 0.3 * n_words)::INT
        + 4 * (n_symbols > 0.25 * n_words)::INT
        + 8 * (n_capitals > 0.5 * word_chars)::INT
        + 16 * (n_non_letters > 0.5 * word_chars)::INT
        + 32 * (word_chars NOT BETWEEN 2 * n_words AND 20 * n_words)::INT
        + 64 * (n_dup_lines > 0.5 * n_lines)::INT
        + 128 * (n_insults >= 2)::INT AS failures
    FROM measured
)
SELECT *, failures % 4 > 0 AS base_failed, 2 AS policy_version, failures % 128 = 0 AS kept
FROM ledger
