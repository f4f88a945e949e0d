-- Each raw record line with its cleaned values and the reason to reject it, if any.
WITH cut AS (
    SELECT *, string_split(line, ',') AS pieces,
           string_split(pieces[1], ';') AS head,
           string_split(nullif(pieces[2], ''), ';') AS tail
    FROM raw_movie_lines
    WHERE line_no <> 1 AND line <> ''
)
SELECT line_id, file_id, line_no,
       head[1] AS movie_name,
       head[2][2:-2] AS rating_target_audience,
       head[3][2:-2] AS genre,
       {{whole_number(trim(head[4], ' '))}} AS release_year,
       head[5][2:] AS release_date,
       coalesce(tail[1][:-2], 'not mentioned') AS release_year_and_country,
       {{decimal_number(trim(coalesce(tail[2], '0'), ' '))}} AS score,
       {{decimal_number(trim(coalesce(tail[3], '0'), ' '))}} AS votes,
       coalesce(tail[4][2:-2], 'not mentioned') AS director,
       coalesce(tail[5][2:-2], 'not mentioned') AS writer,
       coalesce(tail[6][2:-2], 'not mentioned') AS star,
       coalesce(tail[7][2:-2], 'not mentioned') AS country,
       {{whole_number(trim(coalesce(tail[8], '0'), ' '))}} AS budget,
       {{decimal_number(trim(coalesce(nullif(tail[9][2:-2], ''), '0'), ' '))}} AS gross,
       coalesce(tail[10][2:-2], 'not mentioned') AS company,
       coalesce(tail[11], '0') AS runtime,
       CASE WHEN len(pieces) > 3 THEN 'extra_commas'
            WHEN len(head) < 5 THEN 'short_head'
            WHEN len(tail) NOT IN (10, 11) THEN 'tail_width'
            WHEN release_year IS NULL OR budget IS NULL THEN 'bad_integer'
            WHEN score IS NULL OR votes IS NULL OR gross IS NULL THEN 'bad_number'
       END AS reason
FROM cut
