SELECT genre AS genre_name,
       row_number() OVER (PARTITION BY genre ORDER BY gross DESC, row_id)::INT AS place,
       row_id, movie_name, director, gross
FROM {{stream_latest_movies}}
WHERE genre IS NOT NULL AND gross > 0
QUALIFY place <= 10
