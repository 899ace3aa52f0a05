WITH lines AS (SELECT order_id, quantity * price_per_unit - discount AS line_value FROM clean_items),
compared AS (
    SELECT o.order_id, total_amount, count(l.order_id) AS line_count, count(line_value) AS valued,
           round(coalesce(sum(line_value), 0), 2) AS lines_total
    FROM clean_orders o LEFT JOIN lines l ON l.order_id = o.order_id
    GROUP BY o.order_id, total_amount
)
SELECT * FROM (
    SELECT order_id, total_amount, line_count, lines_total, round(total_amount - lines_total, 2) AS difference,
           CASE WHEN line_count = 0 THEN 'no_lines'
                WHEN valued < line_count THEN 'incomplete_lines'
                WHEN round(total_amount - lines_total, 2) <> 0 THEN 'amount_differs' END AS issue
    FROM compared
) WHERE issue IS NOT NULL
