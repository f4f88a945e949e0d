WITH pairs AS (
    SELECT director_id, star_id, director, star, count(*) AS n_movies,
           coalesce(sum({{known(gross)}}), 0)::BIGINT AS total_gross,
           avg({{known(score)}}) AS mean_score
    FROM {{wide_facts}}
    WHERE director <> star AND 'not mentioned' NOT IN (director, star)
    GROUP BY ALL
    HAVING n_movies > 1
)
SELECT director, star, n_movies, total_gross, mean_score,
       avg({{known(score)}}) FILTER (other.star_id IS DISTINCT FROM pairs.star_id) AS other_score
FROM pairs JOIN fact_movies AS other USING (director_id)
GROUP BY ALL
