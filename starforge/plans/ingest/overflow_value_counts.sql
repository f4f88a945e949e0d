SELECT split_part(line, ',', 3) AS overflow, count(*) AS n
FROM raw_movie_lines
WHERE line_no <> 1 AND overflow <> ''
GROUP BY overflow
