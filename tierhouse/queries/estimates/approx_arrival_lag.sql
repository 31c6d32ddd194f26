SELECT
    store_id,
    count(*) AS sale_rows,
    quantile_disc(lag, 0.5) AS lag_p50,
    quantile_disc(lag, 0.9) AS lag_p90,
    quantile_disc(lag, 0.99) AS lag_p99
FROM (SELECT store_id, CAST(CAST(start_time AS DATE) - t_date AS INTEGER) AS lag FROM star)
WHERE lag IS NOT NULL
GROUP BY store_id
