WITH named AS (
    SELECT DISTINCT file_name, column_name, list_position(names, column_name) AS position
    FROM (SELECT file_name, names, unnest(names) AS column_name FROM file_headers)
    WHERE column_name IS NOT NULL
)
SELECT split_part(file_name, '/', 1) AS folder, column_name, count(DISTINCT file_name) AS files,
       count(line_no) AS data_lines, count(fields[position]) AS filled,
       CAST(max(length(fields[position])) AS INTEGER) AS max_length
FROM named LEFT JOIN data_lines USING (file_name)
GROUP BY 1, 2
