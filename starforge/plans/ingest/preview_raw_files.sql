SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no, line_id)::INT AS place,
       line_no, line
FROM raw_movie_lines
WHERE line_no <> 1 AND line <> ''
QUALIFY place <= 5
