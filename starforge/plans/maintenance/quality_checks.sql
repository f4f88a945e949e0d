WITH checked(table_name, key_column, name_column) AS (
    VALUES ('dim_genre', 'genre_id', 'genre_name'), ('dim_rating', 'rating_id', 'rating_code'),
           ('dim_country', 'country_id', 'country_name'),
           ('dim_company', 'company_id', 'company_name'),
           ('dim_person', 'person_id', 'person_name'), ('dim_date', 'date_id', 'release_label'),
           ('fact_movies', 'movie_id', NULL)
), stored AS (
    SELECT *, true AS is_row FROM {{stored_members}}
    UNION ALL SELECT 'fact_movies', movie_id, NULL, true FROM fact_movies
), within_tables AS (
    SELECT table_name,
           unnest([key_column, key_column, name_column, name_column]) AS column_name,
           unnest(['not_null', 'unique', 'not_null', 'unique']) AS rule,
           unnest([count(is_row) - count(member_id),
                   count(member_id) - count(DISTINCT member_id),
                   count(is_row) - count(member_name),
                   count(member_name) - count(DISTINCT member_name)]) AS n_violations
    FROM checked LEFT JOIN stored USING (table_name)
    GROUP BY table_name, key_column, name_column
), dangling AS (
    SELECT * FROM {{fact_keys}} ANTI JOIN stored USING (table_name, member_id)
)
SELECT * FROM within_tables
WHERE column_name IS NOT NULL AND (column_name <> 'release_label' OR rule = 'unique')
UNION ALL
SELECT 'fact_movies', column_name, 'foreign_key', count(member_id)
FROM (
    SELECT unnest(['genre_id', 'rating_id', 'country_id', 'company_id', 'director_id', 'writer_id',
                   'star_id', 'date_id']) AS column_name
) LEFT JOIN dangling USING (column_name)
GROUP BY column_name
