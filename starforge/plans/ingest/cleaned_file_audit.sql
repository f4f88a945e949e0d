SELECT file_id,
       count(*) FILTER (shape = 'empty') AS n_empty,
       count(*) FILTER (shape = 'broken') AS n_broken,
       count(*) FILTER (shape = 'wide') AS n_wide,
       count(*) FILTER (shape = 'short') AS n_short,
       count(*) FILTER (shape = 'full') AS n_full,
       coalesce(any_value(array_to_string(
           list_filter({{standard_columns}}, lambda name: NOT list_contains(names, name)), ','
       )), '') AS missing_columns
FROM {{split_csv_lines}}
GROUP BY file_id
