WITH declared(folder, expected) AS (VALUES
    ('customers', ['customer_id', 'full_name', 'email', 'signup_date', 'phone', 'region']),
    ('orders', ['order_id', 'customer_id', 'order_date', 'status', 'channel', 'total_amount', 'currency']),
    ('order_items', ['order_item_id', 'order_id', 'product_id', 'product_name', 'category', 'quantity',
                     'price_per_unit', 'discount']),
    ('payments', ['payment_id', 'order_id', 'payment_date', 'amount', 'payment_method', 'payment_status'])
),
compared AS (
    SELECT file_name, folder, names IS NOT DISTINCT FROM expected AS is_exact,
           list_filter(expected, lambda name: list_position(names, name) IS NULL) AS missing,
           list_filter(coalesce(names, []), lambda name: NOT list_contains(expected, name)) AS unexpected
    FROM (SELECT DISTINCT file_name, split_part(file_name, '/', 1) AS folder FROM landing_lines) delivered
    JOIN declared USING (folder)
    LEFT JOIN file_headers USING (file_name)
)
SELECT file_name, folder, coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(array_to_string(unexpected, ','), '') AS unexpected_columns,
       CASE WHEN is_exact THEN 'ok' WHEN len(missing) + len(unexpected) = 0 THEN 'misplaced' ELSE 'mismatch' END
           AS verdict
FROM compared
