SELECT 'processed' AS zone, 'customers' AS table_name, count(*) AS row_count, CAST(NULL AS DOUBLE) AS amount_total
FROM clean_customers
UNION ALL SELECT 'processed', 'employees', count(*), NULL FROM clean_employees
UNION ALL SELECT 'processed', 'orders', count(*), sum(total_amount) FROM clean_orders
UNION ALL SELECT 'processed', 'order_items', count(*), sum(discount) FROM clean_items
UNION ALL SELECT 'processed', 'payments', count(*), sum(amount) FROM clean_payments
UNION ALL SELECT 'curated', 'customer_orders_summary', count(*), sum(spent)
          FROM (SELECT sum(total_amount) AS spent FROM clean_orders GROUP BY customer_id)
UNION ALL SELECT 'curated', 'order_facts', count(*), sum(net_revenue) FROM facts
UNION ALL SELECT 'curated', 'daily_sales_aggregates', count(*), sum(total_sales) FROM daily_sales
UNION ALL SELECT 'alerts', 'payment_alert_messages', count(*), sum(total_amount)
          FROM late_payments JOIN clean_customers USING (customer_id)
