WITH erased AS (
    SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL EXCEPT SELECT customer_id FROM customer_snapshot
),
stored(table_name, customer_id, copies, personal) AS (
    SELECT 'customers', customer_id, 1, list_count([full_name, email, phone]) FROM clean_customers
    UNION ALL SELECT 'customer_scd2_history', customer_id, 1, list_count([full_name, email, phone])
              FROM customer_versions
    UNION ALL SELECT 'order_facts', customer_id, 1, list_count([customer_name]) FROM facts
    UNION ALL SELECT 'payment_alert_messages', customer_id, 1, list_count([email, full_name, 'body'])
              FROM late_payments JOIN clean_customers USING (customer_id)
    UNION ALL SELECT unnest(['customers', 'customer_scd2_history', 'order_facts', 'payment_alert_messages']), NULL, 0, 0
)
SELECT table_name, e.customer_id,
       CAST(sum(copies) AS BIGINT) AS rows_before,
       if(e.customer_id IS NOT NULL AND table_name = 'payment_alert_messages', 0, rows_before) AS rows_after,
       CAST(sum(personal) AS BIGINT) AS values_before,
       if(e.customer_id IS NOT NULL, 0, values_before) AS values_after
FROM stored s LEFT JOIN erased e ON s.customer_id = e.customer_id
GROUP BY table_name, e.customer_id
