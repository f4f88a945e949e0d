SELECT movie_id, movie_name, budget, gross, gross - budget AS profit,
       profit / budget AS return_on_budget
FROM fact_movies
WHERE budget > 0 AND gross > 0
