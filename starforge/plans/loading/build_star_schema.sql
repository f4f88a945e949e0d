WITH records AS MATERIALIZED {{line_records}},
dates AS (
    SELECT release_label, row_number() OVER (ORDER BY min(row_id)) AS date_id
    FROM records
    WHERE release_label IS NOT NULL
    GROUP BY release_label
)
SELECT row_number() OVER (ORDER BY row_id) AS movie_id, movie_name, genre_name, rating_code,
       country_name, company_name, director, writer, star, release_label, date_id,
       {{label_date(release_label)}} AS full_date, score, votes, budget, gross, runtime
FROM records LEFT JOIN dates USING (release_label)
