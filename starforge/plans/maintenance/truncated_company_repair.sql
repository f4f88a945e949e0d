SELECT cut.company_id, cut.company_name, count(*)::INT AS n_candidates,
       CASE WHEN n_candidates = 1 THEN min(whole.company_id) END AS full_id,
       CASE WHEN n_candidates = 1 THEN min(whole.company_name) END AS full_name,
       (SELECT count(*) FROM fact_movies WHERE company_id = cut.company_id) AS n_facts
FROM dim_company AS cut
JOIN dim_company AS whole
    ON cut.company_name = trim(split_part(whole.company_name, ',', 1)[:-2], ' ')
WHERE contains(whole.company_name, ',') AND cut.company_name <> ''
GROUP BY cut.company_id, cut.company_name
