SELECT row_id, movie_name, director, release_label AS release_date, genre_name AS genre,
       company_name AS company, score, votes, budget, gross, runtime, as_of,
       count(*) OVER movie AS n_records
FROM {{timed_records}}
WINDOW movie AS (PARTITION BY movie_name, director, release_label)
QUALIFY row_number() OVER (movie ORDER BY as_of DESC, row_id DESC) = 1
