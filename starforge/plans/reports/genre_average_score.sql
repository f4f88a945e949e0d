SELECT genre_name, count(*) AS n_movies, count({{known(score)}}) AS n_scored,
       avg({{known(score)}}) AS mean_score,
       sum({{known(score)}} * {{known(votes)}})
           / sum({{known(votes)}}) FILTER ({{known(score)}} IS NOT NULL) AS weighted_score
FROM fact_movies JOIN dim_genre USING (genre_id)
GROUP BY genre_name
