-- The cleaned CSV has the feed's columns, so it takes the feed's place in the other definitions.
WITH cleaned_csv AS MATERIALIZED (
    SELECT line_id AS row_id, COLUMNS(* EXCLUDE (line_id))::VARCHAR FROM {{clean_raw_movies}}
), movie_feed AS MATERIALIZED (
    SELECT row_id, {{present(COLUMNS(* EXCLUDE (row_id)))}} FROM cleaned_csv
), delivered AS MATERIALIZED (
    SELECT movie_feed.*, movie_name AS name, rating_target_audience AS rating,
           release_label AS released, full_date
    FROM movie_feed JOIN {{repair_release_date}} USING (row_id)
)
SELECT row_number() OVER (ORDER BY gross DESC NULLS LAST, row_id)::INT AS place,
       movie_name, genre_name, rating_code, director, star,
       year(full_date)::INT AS release_year, quarter(full_date)::INT AS quarter,
       score, votes, budget, gross, runtime
FROM {{clean_records}} JOIN (SELECT row_id, full_date FROM delivered) USING (row_id)
WHERE list_count([genre_name, rating_code, director, star, release_label]) = 5
QUALIFY place <= 10
