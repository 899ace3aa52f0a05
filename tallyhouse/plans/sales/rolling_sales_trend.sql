WITH daily AS (
    SELECT region, order_date, sum(total_amount) AS sales FROM regional_orders WHERE order_date IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT region, DATE '2024-10-01' + CAST(unnest(range(365)) AS INTEGER) AS sales_date
    FROM (SELECT DISTINCT region FROM daily)
)
SELECT c.region, sales_date,
       round(coalesce(sum(sales) FILTER (order_date = sales_date), 0), 2) AS day_sales,
       round(coalesce(sum(sales) FILTER (sales_date - order_date BETWEEN 0 AND 6), 0), 2) AS sales_7d,
       round(coalesce(sum(sales) FILTER (sales_date - order_date BETWEEN 7 AND 13), 0), 2) AS previous_7d,
       round(coalesce(sum(sales) FILTER (order_date BETWEEN date_trunc('month', sales_date) AND sales_date), 0), 2)
           AS month_to_date
FROM calendar c JOIN daily d ON c.region IS NOT DISTINCT FROM d.region
GROUP BY c.region, sales_date
