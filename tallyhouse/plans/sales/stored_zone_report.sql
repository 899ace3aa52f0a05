WITH leaders AS (
    SELECT region, customer_id, rank() OVER (PARTITION BY region ORDER BY round(sum(net_revenue), 2) DESC) AS rank
    FROM facts GROUP BY region, customer_id QUALIFY rank <= 3
),
buyers AS (
    SELECT region, min(order_date) AS first_day, max(order_date) AS last_day
    FROM regional_orders GROUP BY region, customer_id
),
sales AS (SELECT DISTINCT order_date, region, channel, total_sales FROM daily_sales),
alerts AS (SELECT region FROM late_payments JOIN clean_customers USING (customer_id))
SELECT area AS region,
       (SELECT round(coalesce(sum(net_revenue), 0), 2)
        FROM facts WHERE region IS NOT DISTINCT FROM area) AS net_revenue,
       (SELECT round(coalesce(sum(total_sales), 0), 2)
        FROM sales WHERE region IS NOT DISTINCT FROM area) AS paid_sales,
       (SELECT coalesce(string_agg(customer_id, ',' ORDER BY rank, customer_id), '')
        FROM leaders WHERE region IS NOT DISTINCT FROM area) AS top_customers,
       (SELECT count(*) FROM buyers
        WHERE region IS NOT DISTINCT FROM area AND last_day >= DATE '2025-09-30' - 90) AS active_customers,
       (SELECT count(*) FROM buyers
        WHERE region IS NOT DISTINCT FROM area AND first_day >= DATE '2025-09-30' - 7) AS first_time_buyers,
       (SELECT count(*) FROM alerts WHERE region IS NOT DISTINCT FROM area) AS late_payments
FROM (SELECT DISTINCT region AS area FROM clean_customers)
