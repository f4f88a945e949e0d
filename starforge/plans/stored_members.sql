-- Every row of the six dimensions.
SELECT 'dim_genre' AS table_name, genre_id AS member_id, genre_name AS member_name FROM dim_genre
UNION ALL SELECT 'dim_rating', rating_id, rating_code FROM dim_rating
UNION ALL SELECT 'dim_country', country_id, country_name FROM dim_country
UNION ALL SELECT 'dim_company', company_id, company_name FROM dim_company
UNION ALL SELECT 'dim_person', person_id, person_name FROM dim_person
UNION ALL SELECT 'dim_date', date_id, release_label FROM dim_date
