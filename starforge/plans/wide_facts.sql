-- Every fact with its members. A NaN score is null.
SELECT fact.* REPLACE (if(isnan(score), NULL, score) AS score),
       genre_name, rating_code, country_name, company_name,
       directing.person_name AS director, writing.person_name AS writer,
       starring.person_name AS star, dim_date.* EXCLUDE (date_id)
FROM fact_movies AS fact
LEFT JOIN dim_genre USING (genre_id)
LEFT JOIN dim_rating USING (rating_id)
LEFT JOIN dim_country USING (country_id)
LEFT JOIN dim_company USING (company_id)
LEFT JOIN dim_person AS directing ON director_id = directing.person_id
LEFT JOIN dim_person AS writing ON writer_id = writing.person_id
LEFT JOIN dim_person AS starring ON star_id = starring.person_id
LEFT JOIN dim_date USING (date_id)
