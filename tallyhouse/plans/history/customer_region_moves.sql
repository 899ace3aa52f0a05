SELECT CAST(date_trunc('month', saved_at) AS DATE) AS move_month, from_region, region AS to_region,
       count(*) AS moves, count(DISTINCT customer_id) AS customers
FROM (
    SELECT *, lag(region) OVER saves AS from_region, row_number() OVER saves AS nth
    FROM customer_saves WINDOW saves AS (PARTITION BY customer_id ORDER BY saved_at)
)
WHERE nth > 1 AND region IS DISTINCT FROM from_region
GROUP BY 1, 2, 3
