WITH changed AS (
    SELECT
        transaction_id,
        count(*) FILTER (change_action = 'DELETE') AS rows_removed,
        count(*) FILTER (change_action = 'INSERT') AS rows_added
    FROM sale_changes
    GROUP BY ALL
)
SELECT
    transaction_id,
    CASE WHEN max(age) = 1 THEN 'INSERT' WHEN min(age) = 2 THEN 'DELETE' ELSE 'UPDATE' END AS net_action,
    rows_removed,
    rows_added,
    CAST(sum(quantity) FILTER (age = 2) AS BIGINT) AS old_quantity,
    CAST(sum(quantity) FILTER (age = 1) AS BIGINT) AS new_quantity
FROM sale_snapshots JOIN changed USING (transaction_id)
WHERE age <= 2
GROUP BY transaction_id, rows_removed, rows_added
