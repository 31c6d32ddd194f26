-- The distinct calendar rows of each load day. The newest day has age 1, the previous one age 2.
SELECT *, dense_rank() OVER (ORDER BY load_day DESC) AS age
FROM (SELECT DISTINCT * EXCLUDE (loaded_at), CAST(loaded_at AS DATE) AS load_day FROM stg_dimdates)
