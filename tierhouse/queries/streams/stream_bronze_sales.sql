SELECT * EXCLUDE (loaded_at), max(loaded_at) AS loaded_at
FROM stg_sales
WHERE CAST(loaded_at AS DATE) = (SELECT max(load_day) FROM sale_snapshots)
GROUP BY ALL
