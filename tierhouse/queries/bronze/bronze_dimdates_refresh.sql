SELECT *
FROM stg_dimdates
WHERE CAST(loaded_at AS DATE) = (SELECT max(load_day) FROM calendar_snapshots)
