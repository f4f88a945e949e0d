SELECT table_name, count(stored.member_id) AS n_before,
       n_before - count(unused.member_id) AS n_after
FROM {{star_tables}}
LEFT JOIN {{stored_members}} AS stored USING (table_name)
LEFT JOIN {{unused_members}} AS unused USING (table_name, member_id)
WHERE table_name <> 'fact_movies'
GROUP BY table_name
UNION ALL
SELECT 'fact_movies', count(*), count(*) FROM fact_movies
