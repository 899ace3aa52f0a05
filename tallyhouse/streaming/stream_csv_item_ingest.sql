SELECT fields[1] AS order_item_id, fields[2] AS order_id, fields[3] AS product_id, fields[4] AS product_name,
       fields[5] AS category,
       CASE WHEN regexp_full_match(fields[6], '-?\d+') THEN TRY_CAST(fields[6] AS INTEGER) END AS quantity,
       CASE WHEN regexp_full_match(fields[7], '-?\d+(\.\d+)?') THEN TRY_CAST(fields[7] AS DOUBLE) END AS price_per_unit,
       CASE WHEN regexp_full_match(fields[8], '-?\d+(\.\d+)?') THEN TRY_CAST(fields[8] AS DOUBLE) END AS discount
FROM data_lines
WHERE starts_with(file_name, 'order_items/')
