SELECT * FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY region ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS rank
    FROM (
        SELECT customer_id, customer_name, region, round(sum(net_revenue), 2) AS total_revenue FROM facts GROUP BY ALL
    )
) WHERE rank <= 3
