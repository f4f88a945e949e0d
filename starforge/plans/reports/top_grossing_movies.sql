SELECT row_number() OVER (ORDER BY gross DESC NULLS LAST, movie_id)::INT AS place,
       movie_name, genre_name, rating_code, director, star, release_year, quarter,
       score, votes, budget, gross, runtime
FROM {{wide_facts}} SEMI JOIN dim_date USING (date_id)
WHERE list_count([genre_name, rating_code, director, star]) = 4
QUALIFY place <= 10
