WITH cells AS (
    SELECT
        feed,
        column_name,
        fields[field_no] AS field,
        abs(round(numbers[field_no] * if(scale = 2, 100, 1))) < 10 ** coalesce(digits, 5) AS fits,
        length(rtrim(split_part(field, '.', 2), '0')) > scale AS changed
    FROM declared_columns LEFT JOIN feed_records USING (feed)
    WHERE kind IN ('decimal', 'bigint')
)
SELECT
    feed,
    column_name,
    count(field) AS value_count,
    count(field) - count(fits) AS not_numbers,
    count(*) FILTER (NOT fits) AS overflows,
    count(*) FILTER (fits AND changed) AS rounded
FROM cells
GROUP BY ALL
