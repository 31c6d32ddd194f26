WITH calendar AS (
    SELECT * FROM calendar_snapshots WHERE age = 1 AND cal_date IS NOT NULL
),
verdicts AS (
    SELECT
        cal_date,
        date_id IS DISTINCT FROM CAST(strftime(cal_date, '%y%m%d') AS INTEGER) AS date_id,
        day_long_name IS DISTINCT FROM dayname(cal_date) AS day_long_name,
        calendar_day IS DISTINCT FROM dayofyear(cal_date) AS calendar_day,
        calendar_month IS DISTINCT FROM month(cal_date) AS calendar_month,
        calendar_day_in_month IS DISTINCT FROM day(cal_date) AS calendar_day_in_month,
        calendar_number_of_days_in_month IS DISTINCT FROM day(last_day(cal_date))
            AS calendar_number_of_days_in_month,
        calendar_quarter IS DISTINCT FROM quarter(cal_date) AS calendar_quarter,
        calendar_year IS DISTINCT FROM year(cal_date) AS calendar_year,
        count(*) OVER (PARTITION BY cal_date) > 1 AS conflict,
        cal_date < max(cal_date) OVER () AND cal_date + 1 NOT IN (SELECT cal_date FROM calendar) AS gap_after
    FROM calendar
)
SELECT DISTINCT cal_date, problem
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (cal_date)) INTO NAME problem VALUE found)
WHERE found
