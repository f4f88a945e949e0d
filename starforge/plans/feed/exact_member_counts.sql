-- The counts that approx_member_counts estimates.
WITH periods AS (
    SELECT row_id, unnest([received_at::DATE::VARCHAR, 'all']) AS period FROM movie_feed
), cells AS (
    SELECT *, unnest((SELECT list(table_name) FROM {{star_tables}})) AS table_name FROM periods
)
SELECT period, table_name, count(member_name) AS n_values, count(DISTINCT member_name) AS n_distinct
FROM cells LEFT JOIN {{feed_members}} USING (row_id, table_name)
WHERE table_name <> 'fact_movies'
GROUP BY period, table_name
