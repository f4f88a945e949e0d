-- What a streamed load stores, apart from movie_id, which depends on the order of arrival.
SELECT row_id, movie_name, genre_name, rating_code, country_name, company_name, director, writer,
       star, release_label, {{label_date(release_label)}} AS full_date,
       score, votes, budget, gross, runtime
FROM {{feed_records}}
