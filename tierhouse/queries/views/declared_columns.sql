-- The business columns of each feed, in field order.
SELECT *
FROM (VALUES
    ('customers', 1, 'customer_id', 'text', NULL, NULL),
    ('customers', 2, 'customer_name', 'text', NULL, NULL),
    ('customers', 3, 'date_of_birth', 'date', NULL, NULL),
    ('products', 1, 'product_id', 'text', NULL, NULL),
    ('products', 2, 'product_name', 'text', NULL, NULL),
    ('products', 3, 'price', 'decimal', 4, 2),
    ('sales', 1, 'transaction_id', 'bigint', NULL, 0),
    ('sales', 2, 'product_id', 'text', NULL, NULL),
    ('sales', 3, 'customer_id', 'text', NULL, NULL),
    ('sales', 4, 'store_id', 'text', NULL, NULL),
    ('sales', 5, 't_date', 'date', NULL, NULL),
    ('sales', 6, 'quantity', 'decimal', 2, 0),
    ('stores', 1, 'store_id', 'text', NULL, NULL),
    ('stores', 2, 'store_name', 'text', NULL, NULL),
    ('dimdates', 1, 'date_id', 'decimal', 6, 0),
    ('dimdates', 2, 'cal_date', 'date', NULL, NULL),
    ('dimdates', 3, 'date_long_description', 'text', NULL, NULL),
    ('dimdates', 4, 'date_short_description', 'text', NULL, NULL),
    ('dimdates', 5, 'day_long_name', 'text', NULL, NULL),
    ('dimdates', 6, 'day_short_name', 'text', NULL, NULL),
    ('dimdates', 7, 'month_long_name', 'text', NULL, NULL),
    ('dimdates', 8, 'month_short_name', 'text', NULL, NULL),
    ('dimdates', 9, 'calendar_day', 'decimal', 3, 0),
    ('dimdates', 10, 'calendar_week', 'decimal', 2, 0),
    ('dimdates', 11, 'calendar_week_start_date_id', 'text', NULL, NULL),
    ('dimdates', 12, 'calendar_week_end_date_id', 'text', NULL, NULL),
    ('dimdates', 13, 'calendar_day_in_week', 'decimal', 1, 0),
    ('dimdates', 14, 'calendar_month', 'decimal', 2, 0),
    ('dimdates', 15, 'calendar_month_start_date_id', 'decimal', 6, 0),
    ('dimdates', 16, 'calendar_month_end_date_id', 'decimal', 6, 0),
    ('dimdates', 17, 'calendar_number_of_days_in_month', 'decimal', 2, 0),
    ('dimdates', 18, 'calendar_day_in_month', 'decimal', 2, 0),
    ('dimdates', 19, 'calendar_quarter', 'decimal', 1, 0),
    ('dimdates', 20, 'calendar_quarter_start_date_id', 'decimal', 6, 0),
    ('dimdates', 21, 'calendar_quarter_end_date_id', 'decimal', 6, 0),
    ('dimdates', 22, 'calendar_number_of_days_in_quarter', 'decimal', 2, 0),
    ('dimdates', 23, 'calendar_day_in_quarter', 'decimal', 2, 0),
    ('dimdates', 24, 'calendar_year', 'decimal', 4, 0),
    ('dimdates', 25, 'calendar_year_start_date_id', 'decimal', 6, 0),
    ('dimdates', 26, 'calendar_year_end_date_id', 'decimal', 6, 0),
    ('dimdates', 27, 'calendar_number_of_days_in_year', 'decimal', 3, 0),
    ('dimdates', 28, 'fiscal_day', 'decimal', 1, 0),
    ('dimdates', 29, 'fiscal_week', 'decimal', 1, 0),
    ('dimdates', 30, 'fiscal_week_start_date_id', 'decimal', 1, 0),
    ('dimdates', 31, 'fiscal_week_end_date_id', 'decimal', 1, 0),
    ('dimdates', 32, 'fiscal_day_in_week', 'decimal', 1, 0),
    ('dimdates', 33, 'fiscal_month', 'decimal', 2, 0),
    ('dimdates', 34, 'fiscal_month_start_date_id', 'decimal', 6, 0),
    ('dimdates', 35, 'fiscal_month_end_date_id', 'decimal', 6, 0),
    ('dimdates', 36, 'fiscal_number_of_days_in_month', 'decimal', 2, 0),
    ('dimdates', 37, 'fiscal_day_in_month', 'decimal', 2, 0),
    ('dimdates', 38, 'fiscal_quarter', 'decimal', 1, 0),
    ('dimdates', 39, 'fiscal_quarter_start_date_id', 'decimal', 6, 0),
    ('dimdates', 40, 'fiscal_quarter_end_date_id', 'decimal', 6, 0),
    ('dimdates', 41, 'fiscal_number_of_days_in_quarter', 'decimal', 2, 0),
    ('dimdates', 42, 'fiscal_day_in_quarter', 'decimal', 2, 0),
    ('dimdates', 43, 'fiscal_year', 'decimal', 4, 0),
    ('dimdates', 44, 'fiscal_year_start_date_id', 'decimal', 6, 0),
    ('dimdates', 45, 'fiscal_year_end_date_id', 'decimal', 6, 0),
    ('dimdates', 46, 'fiscal_number_of_days_in_year', 'decimal', 3, 0)
) AS declared(feed, field_no, column_name, kind, digits, scale)
