-- The value of each standard column in each CSV line that a load keeps.
SELECT line_id, file_id, column_name,
       {{present(fields[list_position(names, column_name)])}} AS value
FROM (SELECT *, unnest({{standard_columns}}) AS column_name FROM {{split_csv_lines}})
WHERE shape IN ('short', 'full')
