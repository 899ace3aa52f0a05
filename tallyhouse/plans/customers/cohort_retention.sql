WITH placed AS (
    SELECT *, CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
    FROM dated_orders
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS month_offset, cohort_size,
       count(DISTINCT customer_id) AS buyers, count(DISTINCT customer_id) / cohort_size AS retention,
       sum(total_amount) AS total_sales
FROM placed
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY 1) sizes USING (cohort_month)
GROUP BY 1, 2, 3
