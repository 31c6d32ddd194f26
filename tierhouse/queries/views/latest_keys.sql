-- Per dimension and id, the greatest key among its current rows.
SELECT table_name, business_id, max(surrogate_key) AS latest_key
FROM silver_rows
WHERE current_flag_status = 'True' AND table_name <> 'sales'
GROUP BY ALL
