WITH unseen AS (
    SELECT table_name, member_name, min(row_id) AS first_row_id
    FROM {{feed_members}} ANTI JOIN {{stored_members}} USING (table_name, member_name)
    WHERE table_name <> 'dim_date'
    GROUP BY table_name, member_name
)
SELECT unseen.*, min(member_id) AS similar_id,
       arg_min(stored.member_name, member_id) AS similar_name
FROM unseen
LEFT JOIN {{stored_members}} AS stored
    ON unseen.table_name = stored.table_name
   AND {{folded(unseen.member_name)}} = {{folded(stored.member_name)}}
GROUP BY ALL
