WITH RECURSIVE facts AS (
    SELECT movie_id, lower(movie_name) AS title, full_date,
           nullif(director, 'not mentioned') AS director, nullif(star, 'not mentioned') AS star
    FROM {{wide_facts}}
), matches AS MATERIALIZED (
    SELECT a.movie_id, b.movie_id AS other_id
    FROM facts AS a JOIN facts AS b USING (title)
    WHERE a.movie_id <> b.movie_id
      AND (a.director = b.director OR a.star = b.star OR a.full_date = b.full_date)
), reached(origin, movie_id) AS (
    SELECT movie_id, movie_id FROM matches GROUP BY movie_id HAVING movie_id < min(other_id)
    UNION
    SELECT origin, other_id FROM reached JOIN matches USING (movie_id) WHERE other_id > origin
)
SELECT movie_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY movie_id
