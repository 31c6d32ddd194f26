WITH days AS (
    SELECT
        day,
        day - CAST(isodow(day) - 1 AS INTEGER) AS monday,
        CAST(date_trunc('month', day) AS DATE) AS month_start,
        CAST(date_trunc('quarter', day) AS DATE) AS quarter_start,
        last_day(quarter_start + INTERVAL 2 MONTH) AS quarter_end,
        (month(day) + 10) % 12 + 1 AS period,
        CAST(month_start - to_months((period - 1) % 3) AS DATE) AS season_start,
        last_day(season_start + INTERVAL 2 MONTH) AS season_end,
        CAST(month_start - to_months(period - 1) AS DATE) AS books_open,
        last_day(books_open + INTERVAL 11 MONTH) AS books_close
    FROM (SELECT t_date AS day FROM stg_sales EXCEPT SELECT cal_date FROM calendar_snapshots WHERE age = 1)
    WHERE day IS NOT NULL
)
SELECT
    strftime(day, '%y%m%d')::DECIMAL(6, 0) AS date_id,
    day AS cal_date,
    strftime(day, '%A, %B %-d, %Y') AS date_long_description,
    strftime(day, '%b %-d %Y') AS date_short_description,
    dayname(day) AS day_long_name,
    strftime(day, '%a') AS day_short_name,
    monthname(day) AS month_long_name,
    strftime(day, '%b') AS month_short_name,
    dayofyear(day)::DECIMAL(3, 0) AS calendar_day,
    week(day)::DECIMAL(2, 0) AS calendar_week,
    strftime(monday, '%y%m%d') AS calendar_week_start_date_id,
    strftime(monday + 6, '%y%m%d') AS calendar_week_end_date_id,
    isodow(day)::DECIMAL(1, 0) AS calendar_day_in_week,
    month(day)::DECIMAL(2, 0) AS calendar_month,
    strftime(month_start, '%y%m%d')::DECIMAL(6, 0) AS calendar_month_start_date_id,
    strftime(last_day(day), '%y%m%d')::DECIMAL(6, 0) AS calendar_month_end_date_id,
    day(last_day(day))::DECIMAL(2, 0) AS calendar_number_of_days_in_month,
    day(day)::DECIMAL(2, 0) AS calendar_day_in_month,
    quarter(day)::DECIMAL(1, 0) AS calendar_quarter,
    strftime(quarter_start, '%y%m%d')::DECIMAL(6, 0) AS calendar_quarter_start_date_id,
    strftime(quarter_end, '%y%m%d')::DECIMAL(6, 0) AS calendar_quarter_end_date_id,
    (quarter_end - quarter_start + 1)::DECIMAL(2, 0) AS calendar_number_of_days_in_quarter,
    (day - quarter_start + 1)::DECIMAL(2, 0) AS calendar_day_in_quarter,
    year(day)::DECIMAL(4, 0) AS calendar_year,
    strftime(day, '%y0101')::DECIMAL(6, 0) AS calendar_year_start_date_id,
    strftime(day, '%y1231')::DECIMAL(6, 0) AS calendar_year_end_date_id,
    dayofyear(make_date(year(day), 12, 31))::DECIMAL(3, 0) AS calendar_number_of_days_in_year,
    0::DECIMAL(1, 0) AS fiscal_day,
    0::DECIMAL(1, 0) AS fiscal_week,
    0::DECIMAL(1, 0) AS fiscal_week_start_date_id,
    0::DECIMAL(1, 0) AS fiscal_week_end_date_id,
    calendar_day_in_week AS fiscal_day_in_week,
    period::DECIMAL(2, 0) AS fiscal_month,
    calendar_month_start_date_id AS fiscal_month_start_date_id,
    calendar_month_end_date_id AS fiscal_month_end_date_id,
    calendar_number_of_days_in_month AS fiscal_number_of_days_in_month,
    calendar_day_in_month AS fiscal_day_in_month,
    ((period + 2) // 3)::DECIMAL(1, 0) AS fiscal_quarter,
    strftime(season_start, '%y%m%d')::DECIMAL(6, 0) AS fiscal_quarter_start_date_id,
    strftime(season_end, '%y%m%d')::DECIMAL(6, 0) AS fiscal_quarter_end_date_id,
    (season_end - season_start + 1)::DECIMAL(2, 0) AS fiscal_number_of_days_in_quarter,
    (day - season_start + 1)::DECIMAL(2, 0) AS fiscal_day_in_quarter,
    year(books_open)::DECIMAL(4, 0) AS fiscal_year,
    strftime(books_open, '%y%m%d')::DECIMAL(6, 0) AS fiscal_year_start_date_id,
    strftime(books_close, '%y%m%d')::DECIMAL(6, 0) AS fiscal_year_end_date_id,
    (books_close - books_open + 1)::DECIMAL(3, 0) AS fiscal_number_of_days_in_year
FROM days
