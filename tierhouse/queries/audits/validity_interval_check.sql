SELECT table_name, surrogate_key, 'backward' AS problem
FROM silver_rows
WHERE end_time < start_time
UNION
SELECT table_name, surrogate_key, 'flag'
FROM silver_rows
WHERE current_flag_status <> if(end_time = TIMESTAMP '9999-12-31', 'True', 'False')
UNION
SELECT table_name, a.surrogate_key, 'overlap'
FROM silver_rows a JOIN silver_rows b USING (table_name, business_id)
WHERE a.surrogate_key <> b.surrogate_key
    AND greatest(a.start_time, b.start_time) < least(a.end_time, b.end_time)
