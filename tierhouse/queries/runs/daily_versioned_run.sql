WITH snapshots AS (
    SELECT
        *,
        dense_rank() OVER (PARTITION BY table_name ORDER BY run_date) AS run_no,
        timezone('America/Chicago', timezone('UTC', run_date + INTERVAL 15 HOUR)) AS merged_at
    FROM (SELECT DISTINCT * FROM delivered_rows)
),
series AS (
    SELECT table_name, business_id, business_row, island, min(merged_at) AS start_time, max(run_no) + 1 AS run_no
    FROM (
        SELECT *, run_no - row_number() OVER (PARTITION BY table_name, business_row ORDER BY run_no) AS island
        FROM snapshots
        WHERE business_id IS NOT NULL
    )
    GROUP BY ALL
)
SELECT
    table_name,
    business_id,
    start_time,
    coalesce(merged_at, TIMESTAMP '9999-12-31') AS end_time,
    if(merged_at IS NULL, 'True', 'False') AS current_flag_status
FROM series
LEFT JOIN (SELECT DISTINCT table_name, run_no, merged_at FROM snapshots) USING (table_name, run_no)
