SELECT region, category, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, round(coalesce(sum(discount), 0), 2) AS discount,
       round(coalesce(sum(net_revenue), 0), 2) AS net_revenue
FROM facts
WHERE year(order_date) = 2025 AND month(order_date) = 9
GROUP BY region, category
