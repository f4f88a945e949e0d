SELECT (SELECT coalesce(max(movie_id), 0) FROM fact_movies)
           + row_number() OVER (ORDER BY row_id) AS movie_id,
       movie_name, genre_name, rating_code, country_name, company_name, director, writer, star,
       release_label, date_id, score, votes, budget, gross, runtime
FROM {{feed_records}}
LEFT JOIN (
    SELECT release_label, max(date_id) AS date_id FROM {{date_dimension_upsert}} GROUP BY ALL
) USING (release_label)
