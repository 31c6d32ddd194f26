-- The lines of the five feeds with their text fields; the list is null for a broken line.
WITH named AS (
    SELECT
        *,
        regexp_extract(file_path, '(^|/)(customers|products|sales|stores|dimdates)\.csv$', 2) AS feed,
        line_no > 1 AND regexp_matches(line_text, '[^ \t\r]') AS is_record,
        regexp_full_match(
            line_text || ',', '([ \t\r]*("([^"]|"")*"[ \t\r]*|[^", \t\r][^,]*|),)+'
        ) AS unbroken,
        regexp_extract_all(
            line_text || ',', '[ \t\r]*("(?:[^"]|"")*"|[^", \t\r][^,]*?|)[ \t\r]*,', 1
        ) AS tokens
    FROM landing_lines
)
SELECT
    * EXCLUDE (unbroken, tokens),
    CAST(modified_at + INTERVAL 11 HOUR - INTERVAL 1 MICROSECOND AS DATE) AS run_date,
    CASE WHEN unbroken THEN [
        CASE
            WHEN token IN ('', 'NULL', 'null', '"NULL"', '"null"') THEN NULL
            WHEN starts_with(token, '"') THEN replace(regexp_replace(token, '^"|"$', '', 'g'), '""', '"')
            ELSE token
        END
        FOR token IN tokens
    ] END AS fields
FROM named
WHERE feed <> ''
