WITH good AS (
    SELECT feed, file_path, modified_at, line_no FROM judged_records WHERE reason IS NULL
),
evidence AS (
    SELECT
        feed,
        field_no,
        max(fraction_digits) AS places,
        max(integer_digits) + places AS width,
        CASE
            WHEN bool_and(is_date) THEN 'DATE'
            WHEN bool_and(is_number) AND width <= 38 THEN format('NUMBER({},{})', width, places)
        END AS found
    FROM written_fields JOIN good USING (feed, file_path, modified_at, line_no)
    GROUP BY feed, field_no
)
SELECT
    feed,
    records,
    string_agg(
        format('"{}" {}', upper(column_name), coalesce(found, 'TEXT')), e',\n' ORDER BY field_no
    ) AS description
FROM (SELECT feed, count(*) AS records FROM good GROUP BY feed)
JOIN declared_columns USING (feed)
LEFT JOIN evidence USING (feed, field_no)
GROUP BY feed, records
