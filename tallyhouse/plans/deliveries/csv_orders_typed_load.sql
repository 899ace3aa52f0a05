SELECT file_name, fields[1] AS order_id, fields[2] AS customer_id,
       CASE WHEN regexp_full_match(fields[3], '\d{4}-\d\d-\d\d')
            THEN CAST(TRY_CAST(fields[3] AS DATE) AS TIMESTAMP) END AS order_date,
       fields[4] AS status, fields[5] AS channel,
       CASE WHEN regexp_full_match(fields[6], '-?\d+(\.\d+)?') THEN TRY_CAST(fields[6] AS DOUBLE) END AS total_amount,
       fields[7] AS currency
FROM data_lines
WHERE starts_with(file_name, 'orders/')
