-- The facts with a genre and both amounts known.
SELECT movie_id, genre_name, budget, gross, gross / budget AS multiple
FROM fact_movies JOIN dim_genre USING (genre_id)
WHERE budget > 0 AND gross > 0
