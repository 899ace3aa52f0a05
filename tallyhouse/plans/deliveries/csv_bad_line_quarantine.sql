WITH declared(prefix, width, dates, doubles, integers) AS (VALUES
    ('customers/', 6, [4], [], []),
    ('orders/', 7, [3], [6], []),
    ('order_items/', 8, [], [7, 8], [6]),
    ('payments/', 6, [3], [4], [])
),
judged AS (
    SELECT file_name, line_no, line_text,
           CASE
               WHEN len(fields) <> width THEN 'field_count'
               WHEN fields[1] IS NULL THEN 'null_key'
               WHEN len(list_filter(list_select(fields, dates), lambda text: text IS NOT NULL
                    AND (NOT regexp_full_match(text, '\d{4}-\d\d-\d\d') OR TRY_CAST(text AS DATE) IS NULL))) > 0
                   THEN 'bad_date'
               WHEN len(list_filter(list_select(fields, doubles),
                    lambda text: NOT regexp_full_match(text, '-?\d+(\.\d+)?'))) > 0
                   THEN 'bad_number'
               WHEN len(list_filter(list_select(fields, integers), lambda text: text IS NOT NULL
                    AND (NOT regexp_full_match(text, '-?\d+') OR TRY_CAST(text AS INTEGER) IS NULL))) > 0
                   THEN 'bad_number'
           END AS reason
    FROM data_lines JOIN declared ON starts_with(file_name, prefix)
)
SELECT file_name, line_no, reason, line_text FROM judged WHERE reason IS NOT NULL
