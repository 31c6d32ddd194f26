-- The good records of the calendar feed, typed.
SELECT
    try_cast(round(numbers[1]) AS DECIMAL(6, 0)) AS date_id,
    try_cast(fields[2] AS DATE) AS cal_date,
    fields[3] AS date_long_description,
    fields[4] AS date_short_description,
    fields[5] AS day_long_name,
    fields[6] AS day_short_name,
    fields[7] AS month_long_name,
    fields[8] AS month_short_name,
    try_cast(round(numbers[9]) AS DECIMAL(3, 0)) AS calendar_day,
    try_cast(round(numbers[10]) AS DECIMAL(2, 0)) AS calendar_week,
    fields[11] AS calendar_week_start_date_id,
    fields[12] AS calendar_week_end_date_id,
    try_cast(round(numbers[13]) AS DECIMAL(1, 0)) AS calendar_day_in_week,
    try_cast(round(numbers[14]) AS DECIMAL(2, 0)) AS calendar_month,
    try_cast(round(numbers[15]) AS DECIMAL(6, 0)) AS calendar_month_start_date_id,
    try_cast(round(numbers[16]) AS DECIMAL(6, 0)) AS calendar_month_end_date_id,
    try_cast(round(numbers[17]) AS DECIMAL(2, 0)) AS calendar_number_of_days_in_month,
    try_cast(round(numbers[18]) AS DECIMAL(2, 0)) AS calendar_day_in_month,
    try_cast(round(numbers[19]) AS DECIMAL(1, 0)) AS calendar_quarter,
    try_cast(round(numbers[20]) AS DECIMAL(6, 0)) AS calendar_quarter_start_date_id,
    try_cast(round(numbers[21]) AS DECIMAL(6, 0)) AS calendar_quarter_end_date_id,
    try_cast(round(numbers[22]) AS DECIMAL(2, 0)) AS calendar_number_of_days_in_quarter,
    try_cast(round(numbers[23]) AS DECIMAL(2, 0)) AS calendar_day_in_quarter,
    try_cast(round(numbers[24]) AS DECIMAL(4, 0)) AS calendar_year,
    try_cast(round(numbers[25]) AS DECIMAL(6, 0)) AS calendar_year_start_date_id,
    try_cast(round(numbers[26]) AS DECIMAL(6, 0)) AS calendar_year_end_date_id,
    try_cast(round(numbers[27]) AS DECIMAL(3, 0)) AS calendar_number_of_days_in_year,
    try_cast(round(numbers[28]) AS DECIMAL(1, 0)) AS fiscal_day,
    try_cast(round(numbers[29]) AS DECIMAL(1, 0)) AS fiscal_week,
    try_cast(round(numbers[30]) AS DECIMAL(1, 0)) AS fiscal_week_start_date_id,
    try_cast(round(numbers[31]) AS DECIMAL(1, 0)) AS fiscal_week_end_date_id,
    try_cast(round(numbers[32]) AS DECIMAL(1, 0)) AS fiscal_day_in_week,
    try_cast(round(numbers[33]) AS DECIMAL(2, 0)) AS fiscal_month,
    try_cast(round(numbers[34]) AS DECIMAL(6, 0)) AS fiscal_month_start_date_id,
    try_cast(round(numbers[35]) AS DECIMAL(6, 0)) AS fiscal_month_end_date_id,
    try_cast(round(numbers[36]) AS DECIMAL(2, 0)) AS fiscal_number_of_days_in_month,
    try_cast(round(numbers[37]) AS DECIMAL(2, 0)) AS fiscal_day_in_month,
    try_cast(round(numbers[38]) AS DECIMAL(1, 0)) AS fiscal_quarter,
    try_cast(round(numbers[39]) AS DECIMAL(6, 0)) AS fiscal_quarter_start_date_id,
    try_cast(round(numbers[40]) AS DECIMAL(6, 0)) AS fiscal_quarter_end_date_id,
    try_cast(round(numbers[41]) AS DECIMAL(2, 0)) AS fiscal_number_of_days_in_quarter,
    try_cast(round(numbers[42]) AS DECIMAL(2, 0)) AS fiscal_day_in_quarter,
    try_cast(round(numbers[43]) AS DECIMAL(4, 0)) AS fiscal_year,
    try_cast(round(numbers[44]) AS DECIMAL(6, 0)) AS fiscal_year_start_date_id,
    try_cast(round(numbers[45]) AS DECIMAL(6, 0)) AS fiscal_year_end_date_id,
    try_cast(round(numbers[46]) AS DECIMAL(3, 0)) AS fiscal_number_of_days_in_year,
    loaded_at
FROM judged_records
WHERE feed = 'dimdates' AND reason IS NULL
