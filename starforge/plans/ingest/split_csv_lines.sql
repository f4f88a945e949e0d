-- Each CSV line with its fields, its shape and its file's column names after renaming.
WITH matched AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS quoted
    FROM cleaned_movie_lines
), split AS (
    SELECT *, CASE WHEN array_to_string(quoted, ',') = line THEN {{unquoted(quoted)}} END AS fields
    FROM matched
), headers AS (
    SELECT file_id,
           list_transform(fields, lambda f: replace(lower({{stripped(f)}}), ' ', '_')) AS given,
           MAP {'movie_name': 'name', 'rating_target_audience': 'rating',
                'release_year': 'year', 'release_date': 'released'} AS standard
    FROM split
    WHERE line_no = 1 AND line <> ''
    QUALIFY line_id = min(line_id) OVER (PARTITION BY file_id)
)
SELECT line_id, file_id, fields,
       coalesce(list_transform(
           given, lambda name: if(NOT list_contains(given, standard[name]), standard[name], name)
       ), []) AS names,
       CASE WHEN line_no = 1 THEN 'header'
            WHEN line = '' THEN 'empty'
            WHEN fields IS NULL THEN 'broken'
            WHEN len(fields) > len(names) THEN 'wide'
            WHEN len(fields) < len(names) THEN 'short'
            ELSE 'full'
       END AS shape
FROM split LEFT JOIN headers USING (file_id)
