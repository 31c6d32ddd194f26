-- Each record with its load time and, if it is bad, the reason and the first faulty field.
WITH cells AS (
    SELECT *, fields[field_no] AS field, round(numbers[field_no] * if(scale = 2, 100, 1)) AS units
    FROM feed_records JOIN declared_columns USING (feed)
    WHERE kind <> 'text' AND fields[field_no] IS NOT NULL
),
faults AS (
    SELECT
        *,
        CASE
            WHEN kind = 'date' THEN if(
                regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND try_cast(field AS DATE) >= DATE '0001-01-01',
                NULL,
                'bad_date'
            )
            WHEN units IS NULL THEN 'bad_number'
            WHEN try_cast(units AS BIGINT) IS NULL OR abs(units) >= 10 ** digits THEN 'out_of_range'
        END AS fault
    FROM cells
),
first_faults AS (
    SELECT file_path, modified_at, line_no, min(field_no) AS field_no, arg_min(fault, field_no) AS fault
    FROM faults
    WHERE fault IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (fault),
    if(fields IS NULL, 'broken_quote', fault) AS reason,
    timezone('America/Chicago', timezone('UTC', run_date + INTERVAL 13 HOUR)) AS loaded_at
FROM feed_records LEFT JOIN first_faults USING (file_path, modified_at, line_no)
