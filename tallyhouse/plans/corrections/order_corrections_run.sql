WITH first_updates AS (
    SELECT order_id, customer_id, order_date, status, channel, total_amount, currency FROM order_updates
    WHERE order_id IS NOT NULL AND received_at AT TIME ZONE 'UTC' < TIMESTAMP '2025-10-04'
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC NULLS LAST, customer_id, order_date, status, channel, total_amount, currency) = 1
),
booked AS (
    SELECT 1 AS delivery, * FROM first_updates WHERE total_amount > 0
    UNION ALL SELECT 1, * FROM clean_orders ANTI JOIN first_updates USING (order_id)
    UNION ALL SELECT 2, * EXCLUDE (saved_at) FROM corrected_orders
),
known AS (SELECT b.*, region FROM booked b JOIN clean_customers USING (customer_id)),
paid AS (SELECT * FROM known JOIN clean_payments USING (order_id)),
stored(delivery, table_name, day, amount, is_active) AS (
    SELECT delivery, 'orders', order_date, total_amount, NULL FROM booked
    UNION ALL
    SELECT delivery, 'customer_orders_summary', max(order_date), sum(total_amount),
           if(max(order_date) >= [DATE '2025-10-03', DATE '2025-10-07'][delivery] - 90, 1, 0)
    FROM booked GROUP BY delivery, customer_id
    UNION ALL
    SELECT delivery, 'order_facts', order_date, quantity * price_per_unit - discount, NULL
    FROM known JOIN clean_items USING (order_id)
    UNION ALL
    SELECT delivery, 'daily_sales_aggregates', order_date, sum(sum(total_amount)) OVER sales_group, NULL
    FROM paid WHERE order_date IS NOT NULL AND region IS NOT NULL AND channel IS NOT NULL
    GROUP BY delivery, order_date, region, channel, payment_method
    WINDOW sales_group AS (PARTITION BY delivery, order_date, region, channel)
    QUALIFY count(*) = max(count(*)) OVER sales_group
    UNION ALL
    SELECT delivery, 'payment_alert_messages', order_date, total_amount, NULL FROM paid
    WHERE payment_date - order_date > 2
)
SELECT delivery, table_name, day, count(*) AS row_count, sum(amount) AS amount_total,
       CAST(sum(is_active) AS BIGINT) AS active_customers
FROM stored GROUP BY delivery, table_name, day
