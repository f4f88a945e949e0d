-- The feed as warehouse records.
WITH delivered AS (
    SELECT *, movie_name AS name, rating_target_audience AS rating, release_date AS released
    FROM movie_feed
)
SELECT * FROM {{clean_records}}
