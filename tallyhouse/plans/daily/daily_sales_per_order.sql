WITH totals AS (
    SELECT order_date, region, channel, sum(total_amount) AS total_sales, count(*) AS order_count,
           count(DISTINCT customer_id) AS unique_customers
    FROM regional_orders WHERE order_id IN (SELECT order_id FROM clean_payments)
    GROUP BY order_date, region, channel
),
methods AS (
    SELECT order_date, region, channel, payment_method
    FROM paid_orders GROUP BY order_date, region, channel, payment_method
    QUALIFY row_number() OVER (PARTITION BY order_date, region, channel ORDER BY count(*) DESC, payment_method) = 1
)
SELECT t.*, m.payment_method AS most_used_payment_method
FROM totals t
JOIN methods m ON t.order_date IS NOT DISTINCT FROM m.order_date
              AND t.region IS NOT DISTINCT FROM m.region
              AND t.channel IS NOT DISTINCT FROM m.channel
