SELECT company_name, count(*) AS n_movies,
       coalesce(sum({{known(budget)}}), 0)::BIGINT AS total_budget,
       coalesce(sum({{known(gross)}}), 0)::BIGINT AS total_gross,
       avg({{known(score)}}) AS mean_score,
       sum({{known(gross)}} - {{known(budget)}})
           / sum(budget) FILTER (budget > 0 AND gross > 0) AS return_on_budget
FROM fact_movies JOIN dim_company USING (company_id)
WHERE company_name <> 'not mentioned'
GROUP BY company_name
