WITH products AS (
    SELECT product_id, count(DISTINCT order_id) AS n, count(DISTINCT order_id) FILTER (status = 'returned') AS returned
    FROM clean_items JOIN clean_orders USING (order_id)
    WHERE product_id IS NOT NULL AND status IN ('delivered', 'returned') GROUP BY product_id
)
SELECT product_id, n AS order_count, returned, p AS return_rate,
       CASE WHEN returned = 0 THEN 0
            ELSE (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
       END AS rate_at_least
FROM (SELECT *, returned / n AS p, CAST(1.96 AS DOUBLE) AS z FROM products)
