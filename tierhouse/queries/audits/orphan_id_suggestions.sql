WITH named AS (
    SELECT
        unnest(['customers', 'products', 'stores']) AS dim_name,
        unnest([customer_id, product_id, store_id]) AS id
    FROM sale_snapshots
    WHERE age = 1
),
known AS (
    SELECT dim_name, id FROM delivered_ids QUALIFY load_day = max(load_day) OVER (PARTITION BY dim_name)
),
orphans AS (
    SELECT dim_name, id, count(*) AS sale_rows FROM named ANTI JOIN known USING (dim_name, id) GROUP BY ALL
)
SELECT o.dim_name, o.id AS orphan_id, sale_rows, min(k.id) AS suggested_id, count(*) AS candidates
FROM orphans o
JOIN known k ON k.dim_name = o.dim_name
    AND lower(regexp_replace(k.id, '[ \t\r]', '', 'g')) = lower(regexp_replace(o.id, '[ \t\r]', '', 'g'))
GROUP BY ALL
