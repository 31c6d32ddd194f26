WITH named AS (
    SELECT load_day, 'customers' AS dim_name, customer_id AS id FROM sale_snapshots
    UNION ALL
    SELECT load_day, 'products', product_id FROM sale_snapshots
    UNION ALL
    SELECT load_day, 'stores', store_id FROM sale_snapshots
),
editions AS (
    SELECT dim_name, load_day, bool_or(id IS NULL) AS has_null FROM delivered_ids GROUP BY ALL
)
SELECT
    s.load_day,
    s.dim_name,
    count(*) AS sale_rows,
    count(*) - count(s.id) AS null_rows,
    count(s.id) FILTER (k.id IS NULL) AS orphan_rows,
    count(DISTINCT s.id) FILTER (k.id IS NULL) AS orphan_ids,
    coalesce(bool_or(e.has_null), false) AS null_id_known
FROM named s
LEFT JOIN editions e ON e.dim_name = s.dim_name AND e.load_day = (
    SELECT max(load_day) FROM editions WHERE dim_name = s.dim_name AND load_day <= s.load_day
)
LEFT JOIN delivered_ids k ON k.dim_name = s.dim_name AND k.load_day = e.load_day AND k.id = s.id
GROUP BY s.load_day, s.dim_name
