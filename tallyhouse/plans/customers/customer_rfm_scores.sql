SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM (
    SELECT customer_id, CAST(DATE '2025-09-30' - max(order_date) AS INTEGER) AS recency_days, count(*) AS frequency,
           round(sum(total_amount), 2) AS monetary
    FROM dated_orders WHERE order_date <= DATE '2025-09-30'
    GROUP BY customer_id
)
