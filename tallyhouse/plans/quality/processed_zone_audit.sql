WITH checked AS (
    SELECT 'customers' AS table_name, customer_id AS id, signup_date AS day,
           CAST(NULL AS DOUBLE) AS amount, CAST(NULL AS VARCHAR) AS status FROM clean_customers
    UNION ALL SELECT 'employees', employee_id, start_date, NULL, NULL FROM clean_employees
    UNION ALL SELECT 'orders', order_id, order_date, total_amount, NULL FROM clean_orders
    UNION ALL SELECT 'order_items', order_item_id, NULL, price_per_unit, NULL FROM clean_items
    UNION ALL SELECT 'payments', payment_id, payment_date, amount, payment_status FROM clean_payments
),
checks(check_name, table_names) AS (VALUES
    ('null_key', ['customers', 'employees', 'orders', 'order_items', 'payments']),
    ('duplicate_key', ['customers', 'employees', 'orders', 'order_items', 'payments']),
    ('invalid_date', ['customers', 'employees', 'orders', 'payments']),
    ('invalid_amount', ['orders', 'order_items', 'payments']),
    ('invalid_status', ['payments'])
)
SELECT applied.table_name, check_name,
       CASE check_name
           WHEN 'null_key' THEN count(checked.table_name) - count(id)
           WHEN 'duplicate_key' THEN count(id) - count(DISTINCT id)
           WHEN 'invalid_date' THEN count(checked.table_name) - count(day)
           WHEN 'invalid_amount' THEN count(checked.table_name) - count(*) FILTER (amount > 0)
           ELSE count(checked.table_name) - count(*) FILTER (status NOT IN ('failed', 'cancelled'))
       END AS violations,
       count(checked.table_name) AS rows_checked
FROM (SELECT check_name, unnest(table_names) AS table_name FROM checks) applied
LEFT JOIN checked ON checked.table_name = applied.table_name
GROUP BY applied.table_name, check_name
