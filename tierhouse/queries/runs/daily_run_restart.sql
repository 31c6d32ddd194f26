WITH runs AS (
    SELECT run_no, run_date, unnest(['customers', 'products', 'stores', 'sales']) AS table_name
    FROM (SELECT run_date, row_number() OVER (ORDER BY run_date) AS run_no FROM feed_lines GROUP BY run_date)
),
newest AS (
    SELECT DISTINCT run_no, table_name, business_row, customer_id
    FROM runs r JOIN delivered_rows d USING (table_name)
    WHERE d.run_date <= r.run_date
    QUALIFY d.run_date = max(d.run_date) OVER (PARTITION BY run_no, table_name)
),
bronze AS (
    SELECT run_no, table_name, business_row
    FROM newest n
    WHERE table_name <> 'sales' OR EXISTS (
        FROM newest c
        WHERE c.run_no = n.run_no AND c.table_name = 'customers' AND c.customer_id = n.customer_id
    ) OR (
        SELECT bool_or(c.customer_id IS NULL) OR (count(*) > 0 AND n.customer_id IS NULL)
        FROM newest c
        WHERE c.run_no = n.run_no AND c.table_name = 'customers'
    )
),
earlier AS (SELECT * REPLACE (run_no + 1 AS run_no) FROM bronze),
entered AS (FROM bronze EXCEPT FROM earlier),
departed AS (FROM earlier EXCEPT FROM bronze)
SELECT
    run_date,
    table_name,
    (SELECT count(*) FROM delivered_rows WHERE run_date = r.run_date AND table_name = r.table_name) AS staged_rows,
    (SELECT count(*) FROM bronze WHERE run_no = r.run_no AND table_name = r.table_name) AS bronze_rows,
    (SELECT count(*) FROM entered WHERE run_no = r.run_no AND table_name = r.table_name) AS inserts,
    (SELECT count(*) FROM departed WHERE run_no = r.run_no AND table_name = r.table_name) AS deletes
FROM runs r
