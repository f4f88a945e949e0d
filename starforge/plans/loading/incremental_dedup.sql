WITH unseen AS (
    SELECT * FROM {{feed_records}} AS record ANTI JOIN {{wide_facts}} AS fact ON {{same_movie}}
    QUALIFY row_id = min(row_id) OVER (PARTITION BY movie_name, director, release_label)
)
SELECT (SELECT coalesce(max(movie_id), 0) FROM fact_movies)
           + row_number() OVER (ORDER BY row_id) AS movie_id, *
FROM unseen
