-- Every field of every unbroken line, with what its written form says about its type.
SELECT
    * EXCLUDE (fields, line_text),
    regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND coalesce(try_cast(field AS DATE) >= DATE '0001-01-01', field IS NULL) AS is_date,
    regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]+)?') AS is_number,
    greatest(length(ltrim(split_part(field, '.', 1), '+-0')), 1) AS integer_digits,
    length(split_part(field, '.', 2)) AS fraction_digits
FROM (SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS field_no FROM feed_lines)
