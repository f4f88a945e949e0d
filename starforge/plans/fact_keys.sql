-- Every foreign key of every fact, with its column and the dimension it refers to.
SELECT movie_id,
       unnest(['genre_id', 'rating_id', 'country_id', 'company_id',
               'director_id', 'writer_id', 'star_id', 'date_id']) AS column_name,
       unnest(['dim_genre', 'dim_rating', 'dim_country', 'dim_company',
               'dim_person', 'dim_person', 'dim_person', 'dim_date']) AS table_name,
       unnest([genre_id, rating_id, country_id, company_id,
               director_id, writer_id, star_id, date_id]) AS member_id
FROM fact_movies
