WITH lives AS (
    SELECT min(load_day) AS first_day, max(load_day) AS last_day, list(load_day) AS days
    FROM sale_snapshots
    GROUP BY transaction_id, product_id, customer_id, store_id, t_date, quantity
)
SELECT
    load_day,
    count(*) FILTER (list_contains(days, load_day)) AS delivered_rows,
    count(*) FILTER (NOT list_contains(days, load_day)) AS dropped_rows
FROM (SELECT DISTINCT load_day FROM sale_snapshots) JOIN lives ON load_day BETWEEN first_day AND last_day
GROUP BY load_day
