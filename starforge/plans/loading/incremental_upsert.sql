WITH record AS MATERIALIZED {{last_records}}, fact AS MATERIALIZED {{wide_facts}}
SELECT movie_id, 'updated' AS action, record.* EXCLUDE (row_id)
FROM record JOIN fact ON {{same_movie}}
UNION ALL
SELECT (SELECT coalesce(max(movie_id), 0) FROM fact_movies) + row_number() OVER (ORDER BY row_id),
       'inserted', * EXCLUDE (row_id)
FROM record ANTI JOIN fact ON {{same_movie}}
UNION ALL
SELECT movie_id, 'kept', movie_name, genre_name, rating_code, country_name, company_name, director,
       writer, star, release_label, score, votes, budget, gross, runtime
FROM fact ANTI JOIN record ON {{same_movie}}
