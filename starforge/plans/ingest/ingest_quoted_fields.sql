WITH matched AS (
    SELECT line_id, rtrim(line, ',') || ';' AS text,
           regexp_extract_all(text, '("(?:[^"]|"")*"|[^";][^;]*|);', 1) AS quoted
    FROM raw_movie_lines
    WHERE line_no <> 1 AND line <> ''
), sound AS (
    -- Quoting is sound when the fields that were found make up the whole line.
    SELECT line_id, list_transform({{unquoted(quoted)}}, lambda field: nullif(field, '')) AS f
    FROM matched
    WHERE array_to_string(quoted, ';') || ';' = text AND len(quoted) = 15
)
SELECT line_id, f[1] AS name, f[2] AS rating, f[3] AS genre, f[4] AS year, f[5] AS released,
       f[6] AS score, f[7] AS votes, f[8] AS director, f[9] AS writer, f[10] AS star,
       f[11] AS country, f[12] AS budget, f[13] AS gross, f[14] AS company, f[15] AS runtime
FROM sound
WHERE f[1] IS DISTINCT FROM 'name' OR f[4] IS DISTINCT FROM 'year'
