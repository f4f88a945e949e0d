WITH statements AS (
    SELECT *, row(score, votes, budget, gross, runtime) AS figures
    FROM {{timed_records}}
    QUALIFY row_id = max(row_id) OVER (PARTITION BY movie_name, director, release_label, as_of)
), starts AS (
    SELECT * FROM statements
    QUALIFY figures IS DISTINCT FROM
            lag(figures) OVER (PARTITION BY movie_name, director, release_label ORDER BY as_of)
)
SELECT row_id, movie_name, director, release_label AS release_date,
       (row_number() OVER history)::INT AS version, as_of AS valid_from,
       lead(as_of) OVER history AS valid_to, score, votes, budget, gross, runtime
FROM starts
WINDOW history AS (PARTITION BY movie_name, director, release_label ORDER BY as_of)
