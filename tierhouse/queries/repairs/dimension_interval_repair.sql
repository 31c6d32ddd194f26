WITH ends AS (
    SELECT
        *,
        CASE
            WHEN business_id IS NULL OR end_time <= start_time THEN greatest(start_time, end_time)
            ELSE least(lead(start_time) OVER timeline, max(end_time) OVER timeline)
        END AS new_end,
        if(new_end = TIMESTAMP '9999-12-31', 'True', 'False') AS new_flag
    FROM silver_rows
    WHERE table_name <> 'sales'
    WINDOW timeline AS (
        PARTITION BY table_name, business_id, start_time < end_time ORDER BY start_time, surrogate_key
    )
)
SELECT table_name, surrogate_key, business_id, start_time, new_end AS end_time, new_flag AS current_flag_status
FROM ends
WHERE new_end <> end_time OR new_flag <> current_flag_status
