WITH records AS (
    SELECT 'customers' AS table_name, customer_id AS record_id,
           ['full_name', 'email', 'signup_date', 'phone', 'region'] AS names,
           [full_name, email, signup_date::VARCHAR, phone, region] AS cells
    FROM raw_customers
    UNION ALL
    SELECT 'employees', employee_id, ['full_name', 'email', 'role', 'team', 'contact_number', 'start_date'],
           [full_name, email, role, team, contact_number, start_date::VARCHAR]
    FROM raw_employees
    UNION ALL
    SELECT 'orders', order_id, ['customer_id', 'order_date', 'status', 'channel', 'total_amount', 'currency'],
           [customer_id, order_date::VARCHAR, status, channel, total_amount::VARCHAR, currency]
    FROM raw_orders
    UNION ALL
    SELECT 'order_items', order_item_id,
           ['order_id', 'product_id', 'product_name', 'category', 'quantity', 'price_per_unit', 'discount'],
           [order_id, product_id, product_name, category, quantity::VARCHAR, price_per_unit::VARCHAR,
            (discount + 0)::VARCHAR]
    FROM raw_order_items
    UNION ALL
    SELECT 'payments', payment_id, ['order_id', 'payment_date', 'amount', 'payment_method', 'payment_status'],
           [order_id, payment_date::VARCHAR, amount::VARCHAR, payment_method, payment_status]
    FROM raw_payments
),
ids AS (
    SELECT table_name, record_id, names, count(*) AS row_count, list(DISTINCT cells) AS variants
    FROM records WHERE record_id IS NOT NULL
    GROUP BY table_name, record_id, names
)
SELECT table_name, record_id, row_count, len(variants) AS distinct_rows,
       array_to_string(list_filter(names, lambda name, i:
           len(list_filter(variants, lambda cells: cells[i] IS DISTINCT FROM variants[1][i])) > 0), ',')
           AS differing_columns
FROM ids
WHERE len(variants) > 1
