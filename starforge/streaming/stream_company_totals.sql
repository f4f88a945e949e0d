SELECT company AS company_name, count(*) AS n_movies,
       coalesce(sum({{known(budget)}}), 0)::BIGINT AS total_budget,
       coalesce(sum({{known(gross)}}), 0)::BIGINT AS total_gross,
       avg({{known(score)}}) AS mean_score
FROM {{stream_latest_movies}}
WHERE company <> 'not mentioned'
GROUP BY company
