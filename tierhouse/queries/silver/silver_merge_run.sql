WITH changes AS (
    SELECT change_action, transaction_id
    FROM sale_changes s
    JOIN silver_customers_merge c ON c.customer_id = s.customer_id AND c.current_flag_status = 'True'
    JOIN silver_products_merge p ON p.product_id = s.product_id AND p.current_flag_status = 'True'
    JOIN silver_stores_merge t ON t.store_id = s.store_id AND t.current_flag_status = 'True'
),
deletes AS (FROM changes WHERE change_action = 'DELETE'),
inserts AS (FROM changes WHERE change_action = 'INSERT'),
sales(transaction_id, surrogate_key, outcome, start_time, end_time) AS (
    SELECT transaction_id, surrogate_key, 'closed', start_time, TIMESTAMP '2024-03-08 15:00'
    FROM sales_scd SEMI JOIN deletes USING (transaction_id)
    UNION ALL
    SELECT transaction_id, surrogate_key, 'reopened', TIMESTAMP '2024-03-08 15:00', TIMESTAMP '9999-12-31'
    FROM sales_scd ANTI JOIN deletes USING (transaction_id) SEMI JOIN inserts USING (transaction_id)
    WHERE current_flag_status = 'False'
    UNION ALL
    SELECT transaction_id, NULL, 'inserted', TIMESTAMP '2024-03-08 15:00', TIMESTAMP '9999-12-31'
    FROM inserts ANTI JOIN sales_scd USING (transaction_id)
),
merged(table_name, business_id, old_key, outcome, start_time, end_time) AS (
    SELECT 'customers', customer_id, surrogate_key, outcome, start_time, end_time FROM silver_customers_merge
    UNION ALL
    SELECT 'products', product_id, surrogate_key, outcome, start_time, end_time FROM silver_products_merge
    UNION ALL
    SELECT 'stores', store_id, surrogate_key, outcome, start_time, end_time FROM silver_stores_merge
    UNION ALL
    SELECT 'sales', * REPLACE (CAST(transaction_id AS VARCHAR) AS transaction_id) FROM sales
)
SELECT * REPLACE (if(outcome = 'inserted', NULL, old_key) AS old_key)
FROM merged
WHERE outcome <> 'kept'
