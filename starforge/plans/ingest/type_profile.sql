SELECT file_id, column_name,
       count(value) AS n_values,
       count({{whole_number(trim(value, ' '))}}) AS n_integer,
       count({{decimal_number(trim(value, ' '))}}) AS n_number,
       CASE n_values WHEN 0 THEN 'empty' WHEN n_integer THEN 'bigint' WHEN n_number THEN 'double'
            ELSE 'string' END AS type_name
FROM {{csv_cells}}
GROUP BY file_id, column_name
