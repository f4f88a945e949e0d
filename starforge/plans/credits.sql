-- One row per fact and role that a real person holds.
SELECT * FROM (
    SELECT 'director' AS role, director_id AS person_id, * FROM fact_movies
    UNION ALL SELECT 'writer', writer_id, * FROM fact_movies
    UNION ALL SELECT 'star', star_id, * FROM fact_movies
)
JOIN dim_person USING (person_id)
LEFT JOIN dim_date USING (date_id)
WHERE person_name <> 'not mentioned'
