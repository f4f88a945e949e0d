-- The names of the star's tables.
SELECT unnest(['dim_genre', 'dim_rating', 'dim_country', 'dim_company', 'dim_person', 'dim_date',
               'fact_movies']) AS table_name
