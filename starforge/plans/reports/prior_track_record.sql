SELECT movie_id, role, person_id, count(*) OVER earlier AS n_prior,
       avg({{known(gross)}}) OVER earlier AS prior_mean_gross,
       avg({{known(score)}}) OVER earlier AS prior_mean_score,
       (full_date - max(full_date) OVER earlier)::INT AS days_since_last
FROM {{credits}}
WHERE role <> 'writer' AND full_date IS NOT NULL
WINDOW earlier AS (
    PARTITION BY role, person_id ORDER BY full_date
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
)
