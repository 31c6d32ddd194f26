-- The good records of the store feed.
SELECT fields[1] AS store_id, fields[2] AS store_name, loaded_at
FROM judged_records
WHERE feed = 'stores' AND reason IS NULL
