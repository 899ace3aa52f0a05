SELECT order_date, region, channel,
       coalesce(sum(total_amount) FILTER (NOT is_later), 0) AS old_sales,
       count(DISTINCT order_id) FILTER (NOT is_later) AS old_orders,
       sum(total_amount) AS new_sales, count(DISTINCT order_id) AS new_orders
FROM (SELECT *, coalesce(payment_date > DATE '2025-09-23', false) AS is_later FROM paid_orders)
WHERE order_date IS NOT NULL AND region IS NOT NULL AND channel IS NOT NULL
GROUP BY order_date, region, channel
HAVING bool_or(is_later)
