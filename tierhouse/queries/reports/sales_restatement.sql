SELECT
    store_id,
    t_date,
    count(*) FILTER (was_reported) AS reported_rows,
    count(*) FILTER (is_current) AS current_rows,
    CAST(coalesce(sum(quantity) FILTER (was_reported), 0) AS BIGINT) AS reported_quantity,
    CAST(coalesce(sum(quantity) FILTER (is_current), 0) AS BIGINT) AS current_quantity
FROM (
    SELECT
        *,
        start_time <= TIMESTAMP '2024-03-01 15:00' AND end_time > TIMESTAMP '2024-03-01 15:00' AS was_reported,
        current_flag_status = 'True' AS is_current
    FROM star
    WHERE t_date < DATE '2024-03-01'
)
GROUP BY store_id, t_date
HAVING reported_rows <> current_rows OR reported_quantity <> current_quantity
