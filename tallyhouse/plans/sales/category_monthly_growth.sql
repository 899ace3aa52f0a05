WITH monthly AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, category, round(sum(net_revenue), 2) AS revenue
    FROM facts WHERE order_date IS NOT NULL AND net_revenue IS NOT NULL
    GROUP BY 1, 2
)
SELECT m.*, m.revenue / nullif(round(sum(m.revenue) OVER (PARTITION BY m.order_month), 2), 0) AS share,
       p.revenue AS previous_revenue, CASE WHEN p.revenue > 0 THEN m.revenue / p.revenue - 1 END AS growth
FROM monthly m
LEFT JOIN monthly p ON p.category IS NOT DISTINCT FROM m.category AND p.order_month + INTERVAL 1 MONTH = m.order_month
