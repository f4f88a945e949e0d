SELECT row_id, movie_name, rating_code AS rating_target_audience, genre_name AS genre,
       release_label AS release_date, director, writer, star, country_name AS country,
       company_name AS company
FROM {{feed_records}}
