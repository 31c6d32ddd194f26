WITH evidence AS (
    SELECT
        file_path,
        modified_at,
        field_no,
        max(field) FILTER (line_no = 1) AS header,
        count(*) FILTER (is_record) AS reaching,
        count(field) FILTER (is_record) AS filled,
        bool_and(is_date) FILTER (is_record) AS all_dates,
        bool_and(is_number) FILTER (is_record) AS all_numbers,
        max(fraction_digits) FILTER (is_record) AS scale,
        max(integer_digits) FILTER (is_record) + scale AS digits
    FROM written_fields
    WHERE is_record OR line_no = 1
    GROUP BY file_path, modified_at, field_no
)
SELECT
    file_path,
    modified_at,
    CAST(field_no AS INTEGER) AS field_no,
    coalesce(header, 'c' || field_no) AS column_name,
    CASE
        WHEN all_dates THEN 'DATE'
        WHEN all_numbers AND digits <= 38 THEN format('NUMBER({},{})', digits, scale)
        ELSE 'TEXT'
    END AS inferred_type,
    filled < max(reaching) OVER (PARTITION BY file_path, modified_at) AS nullable
FROM evidence
