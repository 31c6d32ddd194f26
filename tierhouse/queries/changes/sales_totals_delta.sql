WITH touched AS (
    SELECT
        store_id,
        t_date,
        count(*) FILTER (change_action = 'INSERT') AS rows_added,
        count(*) FILTER (change_action = 'DELETE') AS rows_removed,
        CAST(coalesce(sum(if(change_action = 'INSERT', quantity, -quantity)), 0) AS BIGINT) AS quantity_delta
    FROM sale_changes
    GROUP BY ALL
)
SELECT t.*, count(s.age) AS sale_rows, CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS total_quantity
FROM touched t
LEFT JOIN sale_snapshots s
    ON s.age = 1 AND s.store_id IS NOT DISTINCT FROM t.store_id AND s.t_date IS NOT DISTINCT FROM t.t_date
GROUP BY ALL
