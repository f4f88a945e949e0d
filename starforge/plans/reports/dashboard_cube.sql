SELECT grouping(release_year, genre_name, rating_code, country_name)::INT AS rolled_up,
       release_year, genre_name, rating_code, country_name, count(*) AS n_movies,
       coalesce(sum({{known(budget)}}), 0)::BIGINT AS total_budget,
       coalesce(sum({{known(gross)}}), 0)::BIGINT AS total_gross,
       avg({{known(score)}}) AS mean_score
FROM {{wide_facts}}
GROUP BY CUBE (release_year, genre_name, rating_code, country_name)
HAVING n_movies > 0
