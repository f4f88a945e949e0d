WITH RECURSIVE links AS MATERIALIZED {{partnerships}},
busiest AS (
    SELECT person_id FROM {{credits}} WHERE role = 'star'
    GROUP BY person_id ORDER BY count(*) DESC, person_id LIMIT 1
), reached(person_id, distance, via_id) USING KEY (person_id) AS (
    SELECT person_id, 0, NULL::BIGINT FROM busiest
    UNION ALL
    SELECT partner_id, min(distance) + 1, min(person_id)
    FROM reached JOIN links USING (person_id)
    WHERE partner_id NOT IN (SELECT person_id FROM recurring.reached)
    GROUP BY partner_id
)
SELECT * FROM (SELECT DISTINCT person_id FROM {{credits}}) LEFT JOIN reached USING (person_id)
WHERE EXISTS (SELECT * FROM busiest)
