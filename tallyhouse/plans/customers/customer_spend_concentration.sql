SELECT *, rank() OVER (ORDER BY spend DESC) AS rank,
       sum(spend) OVER (ORDER BY spend DESC) / sum(spend) OVER () AS cumulative_share
FROM (
    SELECT customer_id, round(sum(total_amount), 2) AS spend
    FROM clean_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
)
