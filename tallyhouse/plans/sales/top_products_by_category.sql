SELECT * FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS INTEGER) AS rank
    FROM (
        SELECT category, product_id, CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_id) AS order_count,
               round(sum(net_revenue), 2) AS revenue
        FROM facts WHERE product_id IS NOT NULL AND net_revenue IS NOT NULL
        GROUP BY category, product_id
    )
) WHERE rank <= 10
