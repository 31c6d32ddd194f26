WITH run_days AS (
    SELECT load_day AS run_day FROM delivered_ids UNION SELECT load_day FROM sale_snapshots
),
known AS (
    SELECT dim_name, run_day, id
    FROM run_days JOIN delivered_ids ON load_day <= run_day
    QUALIFY load_day = max(load_day) OVER (PARTITION BY dim_name, run_day)
),
arrivals AS (
    SELECT * EXCLUDE (load_day, age), min(load_day) AS first_day FROM sale_snapshots GROUP BY ALL
),
releases AS (
    SELECT customer_id, product_id, store_id, first_day, min(c.run_day) AS released_day
    FROM arrivals
    JOIN known c ON c.dim_name = 'customers' AND c.id = customer_id AND c.run_day >= first_day
    JOIN known p ON p.dim_name = 'products' AND p.id = product_id AND p.run_day = c.run_day
    JOIN known t ON t.dim_name = 'stores' AND t.id = store_id AND t.run_day = c.run_day
    GROUP BY ALL
)
SELECT *
FROM arrivals LEFT JOIN releases USING (customer_id, product_id, store_id, first_day)
WHERE released_day IS DISTINCT FROM first_day
