-- The CSV lines that a load keeps, as warehouse records.
WITH delivered AS MATERIALIZED (SELECT *, line_id AS row_id FROM {{read_cleaned_files}})
SELECT * FROM {{clean_records}}
