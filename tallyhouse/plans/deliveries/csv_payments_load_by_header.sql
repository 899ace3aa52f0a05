SELECT file_name, payment_id, order_id,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d')
            THEN CAST(TRY_CAST(date_text AS DATE) AS TIMESTAMP) END AS payment_date,
       CASE WHEN regexp_full_match(amount_text, '-?\d+(\.\d+)?') THEN TRY_CAST(amount_text AS DOUBLE) END AS amount,
       payment_method, payment_status
FROM (
    SELECT file_name,
           fields[list_position(names, 'payment_id')] AS payment_id,
           fields[list_position(names, 'order_id')] AS order_id,
           fields[list_position(names, 'payment_date')] AS date_text,
           fields[list_position(names, 'amount')] AS amount_text,
           fields[list_position(names, 'payment_method')] AS payment_method,
           fields[list_position(names, 'payment_status')] AS payment_status
    FROM data_lines LEFT JOIN file_headers USING (file_name)
    WHERE starts_with(file_name, 'payments/')
)
