SELECT max(date_id) AS date_id, release_label, arg_max_null(full_date, date_id) AS full_date,
       count(DISTINCT date_id) AS n_keys, count(movie_id) AS n_facts
FROM dim_date LEFT JOIN fact_movies USING (date_id)
GROUP BY release_label, if(release_label IS NULL, dim_date.date_id, 0)
