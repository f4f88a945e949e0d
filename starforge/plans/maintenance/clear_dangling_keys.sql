SELECT movie_id, column_name, member_id
FROM {{fact_keys}} ANTI JOIN {{stored_members}} USING (table_name, member_id)
WHERE member_id IS NOT NULL
