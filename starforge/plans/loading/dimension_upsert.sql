WITH stored AS {{stored_members}},
taken AS (
    SELECT table_name, max(member_id) AS highest
    FROM (SELECT * FROM stored UNION ALL BY NAME SELECT * FROM {{fact_keys}})
    GROUP BY table_name
), unseen AS (
    SELECT table_name, member_name, min(row_id) AS first_row
    FROM {{feed_members}} ANTI JOIN stored USING (table_name, member_name)
    GROUP BY ALL
), loaded AS (
    SELECT table_name, member_name, member_id AS stored_id, member_id FROM stored
    UNION ALL
    SELECT table_name, member_name, NULL,
           coalesce(highest, 0)
               + row_number() OVER (PARTITION BY table_name ORDER BY first_row, member_name)
    FROM unseen LEFT JOIN taken USING (table_name)
)
SELECT * FROM loaded WHERE table_name <> 'dim_date'
