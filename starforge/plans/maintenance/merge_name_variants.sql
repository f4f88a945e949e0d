WITH members AS (
    SELECT table_name, member_id, member_name, count(column_name) AS n_references,
           {{folded(member_name)}} AS folded
    FROM {{stored_members}} LEFT JOIN {{fact_keys}} USING (table_name, member_id)
    WHERE table_name <> 'dim_date'
    GROUP BY table_name, member_id, member_name
)
SELECT * EXCLUDE (folded),
       first(member_id) OVER (variants ORDER BY n_references DESC, member_id) AS survivor_id
FROM members
WINDOW variants AS (PARTITION BY table_name, folded)
QUALIFY count(*) OVER variants > 1
