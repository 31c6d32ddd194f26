-- The records, with each field that is written as a number also as one. Three fraction digits
-- decide any rounding to two, and 10^30 stands for a number too long for any column.
SELECT
    *,
    [
        CASE WHEN regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]+)?') THEN coalesce(
            try_cast(regexp_extract(field, '^[^.]*(\.[0-9]{1,3})?') AS DECIMAL(34, 3)),
            CAST('1e30' AS DECIMAL(34, 3))
        ) END
        FOR field IN fields
    ] AS numbers
FROM feed_lines
WHERE is_record
