SELECT movie_id, movie_name, min(movie_id) OVER copies AS first_movie_id,
       count(*) OVER copies AS n_copies, score, votes, budget, gross, runtime
FROM {{wide_facts}}
WINDOW copies AS (PARTITION BY movie_name, director, release_label)
QUALIFY movie_id = max(movie_id) OVER copies
