-- The counts that approx_people_by_period estimates.
SELECT genre_name, period, count(*) AS n_credits, count(DISTINCT person_id) AS n_people
FROM (
    SELECT *, unnest([release_year::VARCHAR, release_year // 10 * 10 || 's', 'all']) AS period
    FROM {{credits}}
    WHERE release_year IS NOT NULL
) JOIN dim_genre USING (genre_id)
GROUP BY genre_name, period
