SELECT genre_name, release_year, count(*) AS n_scored, avg(score) AS mean_score,
       sum(sum(score)) OVER five_years / sum(count(*)) OVER five_years AS trailing_score,
       sum(sum(score)) OVER one_year / sum(count(*)) OVER one_year AS all_genres_score
FROM {{wide_facts}}
WHERE {{known(score)}} IS NOT NULL AND genre_name IS NOT NULL AND release_year IS NOT NULL
GROUP BY genre_name, release_year
WINDOW five_years AS (PARTITION BY genre_name ORDER BY release_year RANGE 4 PRECEDING),
       one_year AS (PARTITION BY release_year)
