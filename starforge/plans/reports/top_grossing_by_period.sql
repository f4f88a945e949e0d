SELECT period, row_number() OVER (PARTITION BY period ORDER BY gross DESC, movie_id)::INT AS place,
       movie_id, movie_name, gross
FROM (
    SELECT *, unnest([release_year::VARCHAR, release_year || '-Q' || quarter]) AS period
    FROM {{wide_facts}}
)
WHERE gross > 0 AND period IS NOT NULL
QUALIFY place <= 10
