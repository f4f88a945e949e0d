-- Each pair of linked people from both sides, with the number of their shared movies.
WITH crews AS MATERIALIZED (SELECT DISTINCT movie_id, person_id FROM {{credits}})
SELECT one.person_id, other.person_id AS partner_id, count(*) AS n_movies
FROM crews AS one JOIN crews AS other USING (movie_id)
WHERE one.person_id <> other.person_id
GROUP BY ALL
