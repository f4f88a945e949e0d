WITH records AS MATERIALIZED {{line_records}},
members AS (
    SELECT table_name, given.member_name AS given, stored.member_name AS stored
    FROM (SELECT DISTINCT table_name, member_name FROM {{record_members}}) AS given
    FULL JOIN (SELECT DISTINCT table_name, member_name FROM {{stored_members}}) AS stored
        USING (table_name, member_name)
)
SELECT table_name, count(given) AS n_input, count(given) FILTER (stored IS NULL) AS n_added,
       n_added + count(stored) AS n_after
FROM {{star_tables}} LEFT JOIN members USING (table_name)
WHERE table_name <> 'fact_movies'
GROUP BY table_name
UNION ALL SELECT 'input', count(*), count(*), count(*) FROM records
UNION ALL SELECT 'fact_movies', count(*), count(*), count(*) + (SELECT count(*) FROM fact_movies)
FROM records
