SELECT row_id, movie_name, genre_id, rating_id, country_id, company_id,
       directing.person_id AS director_id, writing.person_id AS writer_id,
       starring.person_id AS star_id, date_id, score, votes, budget, gross, runtime,
       (list_count([genre_name, rating_code, country_name, company_name, director, writer, star,
                    release_label])
        - list_count([genre_id, rating_id, country_id, company_id, director_id, writer_id, star_id,
                      date_id]))::INT AS n_misses
FROM {{feed_records}}
LEFT JOIN dim_genre USING (genre_name)
LEFT JOIN dim_rating USING (rating_code)
LEFT JOIN dim_country USING (country_name)
LEFT JOIN dim_company USING (company_name)
LEFT JOIN dim_person AS directing ON director = directing.person_name
LEFT JOIN dim_person AS writing ON writer = writing.person_name
LEFT JOIN dim_person AS starring ON star = starring.person_name
LEFT JOIN (SELECT release_label, max(date_id) AS date_id FROM dim_date GROUP BY ALL)
    USING (release_label)
