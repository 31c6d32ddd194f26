WITH editions AS (
    SELECT * EXCLUDE (load_day) FROM calendar_snapshots WHERE age <= 2 AND cal_date IS NOT NULL
),
one_sided AS (
    SELECT * EXCLUDE (age) FROM editions GROUP BY ALL HAVING count(*) = 1
),
differing AS (
    SELECT DISTINCT cal_date, field_no, column_name
    FROM editions JOIN declared_columns ON feed = 'dimdates'
    GROUP BY cal_date, field_no, column_name, to_json(editions) -> column_name
    HAVING min(age) = max(age)
)
SELECT
    cal_date,
    CASE WHEN max(age) = 1 THEN 'added' WHEN min(age) = 2 THEN 'removed' ELSE 'changed' END AS change_kind,
    count(*) FILTER (age = 2) AS old_rows,
    count(*) FILTER (age = 1) AS new_rows,
    CASE WHEN min(age) < max(age) THEN (
        SELECT coalesce(string_agg(column_name, ',' ORDER BY field_no), '')
        FROM differing
        WHERE differing.cal_date = editions.cal_date
    ) END AS changed_columns
FROM editions SEMI JOIN one_sided USING (cal_date)
GROUP BY cal_date
