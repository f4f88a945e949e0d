SELECT coalesce(nullif(concat_ws(',',
           CASE WHEN genre_name IS NULL THEN 'genre' END,
           CASE WHEN rating_code IS NULL THEN 'rating' END,
           CASE WHEN director IS NULL THEN 'director' END,
           CASE WHEN star IS NULL THEN 'star' END,
           CASE WHEN dim_date.date_id IS NULL THEN 'date' END
       ), ''), 'none') AS missing_links,
       count(*) AS n_movies,
       coalesce(sum({{known(gross)}}), 0)::BIGINT AS total_gross,
       first(movie_id ORDER BY gross DESC NULLS LAST, movie_id) AS top_movie_id
FROM {{wide_facts}} AS fact LEFT JOIN dim_date ON fact.date_id = dim_date.date_id
GROUP BY missing_links
