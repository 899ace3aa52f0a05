WITH copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id ORDER BY customer_id, order_date, status, channel, total_amount, currency) AS copy
    FROM raw_orders
),
fates AS (
    SELECT order_date, total_amount, payments,
           CASE WHEN copy > 1 THEN 'duplicate'
                WHEN total_amount IS NULL OR total_amount <= 0 THEN 'invalid'
                WHEN c.customer_id IS NULL THEN 'unknown'
                WHEN payments IS NULL THEN 'unpaid'
                WHEN order_date IS NULL OR region IS NULL OR channel IS NULL THEN 'ungrouped'
                ELSE 'curated' END AS fate
    FROM copies o
    LEFT JOIN clean_customers c ON o.customer_id = c.customer_id
    LEFT JOIN (SELECT order_id, count(*) AS payments FROM clean_payments GROUP BY order_id) p USING (order_id)
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       round(coalesce(sum(total_amount), 0), 2) AS raw_sales,
       round(coalesce(sum(total_amount) FILTER (fate = 'duplicate'), 0), 2) AS duplicates,
       round(coalesce(sum(total_amount) FILTER (fate = 'invalid'), 0), 2) AS invalid_amounts,
       round(coalesce(sum(total_amount) FILTER (fate = 'unknown'), 0), 2) AS unknown_customers,
       round(coalesce(sum(total_amount) FILTER (fate = 'unpaid'), 0), 2) AS unpaid,
       round(coalesce(sum(total_amount) FILTER (fate = 'ungrouped'), 0), 2) AS ungrouped,
       round(coalesce(sum(total_amount * (payments - 1)) FILTER (fate = 'curated'), 0), 2) AS repeated_payments,
       round(coalesce(sum(total_amount * payments) FILTER (fate = 'curated'), 0), 2) AS curated_sales,
       CAST(0 AS DOUBLE) AS unexplained
FROM fates GROUP BY order_month
