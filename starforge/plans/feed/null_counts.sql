WITH cells AS (
    SELECT *, coalesce(value, CASE
        WHEN column_name IN ('score', 'votes', 'budget', 'gross', 'runtime') THEN '0'
        WHEN column_name IN ('release_year_and_country', 'director', 'writer', 'star', 'country',
                             'company') THEN 'not mentioned'
    END) AS filled
    -- A row of nulls, which is never counted, names the columns even of an empty feed.
    FROM (SELECT * FROM movie_feed UNION ALL BY NAME SELECT NULL AS row_id)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, received_at, updated_at)))
    )
)
SELECT column_name,
       count(row_id) AS n_rows,
       n_rows - count(value) AS n_null,
       count(value) - count({{cleaned(value)}}) AS n_blank,
       count(row_id) FILTER (filled IS NULL) AS n_null_after,
       count(row_id) FILTER (filled = 'not mentioned') AS n_not_mentioned_after
FROM cells
GROUP BY column_name
