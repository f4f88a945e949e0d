WITH undated AS (
    SELECT date_id, release_label, count(movie_id) AS n_facts,
           {{cleaned(regexp_replace(release_label, '\([^()]*\)"?$', ''))}} AS bare_label
    FROM dim_date LEFT JOIN fact_movies USING (date_id)
    WHERE full_date IS NULL
    GROUP BY date_id, release_label
)
SELECT date_id, release_label, {{label_date(bare_label)}} AS full_date,
       year(full_date)::INT AS release_year, month(full_date)::INT AS release_month,
       day(full_date)::INT AS release_day, quarter(full_date)::INT AS quarter, n_facts
FROM undated
