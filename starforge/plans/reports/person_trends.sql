SELECT role, person_name, release_year, count(*) AS n_movies,
       sum({{known(gross)}})::BIGINT AS total_gross, avg({{known(score)}}) AS mean_score,
       lag(release_year) OVER career AS previous_year,
       total_gross - lag(total_gross) OVER career AS gross_change
FROM {{credits}}
WHERE role <> 'writer' AND release_year IS NOT NULL
GROUP BY role, person_name, release_year
WINDOW career AS (PARTITION BY role, person_name ORDER BY release_year)
