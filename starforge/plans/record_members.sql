-- Every non-null dimension value in the table "records", with repeats.
SELECT * FROM (
    SELECT unnest(['dim_genre', 'dim_rating', 'dim_country', 'dim_company',
                   'dim_person', 'dim_person', 'dim_person', 'dim_date']) AS table_name,
           unnest([genre_name, rating_code, country_name, company_name,
                   director, writer, star, release_label]) AS member_name,
           row_id
    FROM records
)
WHERE member_name IS NOT NULL
