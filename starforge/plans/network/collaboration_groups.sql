WITH RECURSIVE links AS MATERIALIZED {{partnerships}},
labels(person_id, group_id) USING KEY (person_id) AS (
    SELECT DISTINCT person_id, person_id FROM {{credits}}
    UNION ALL
    SELECT partner_id, min(lowered.group_id)
    FROM labels AS lowered
    JOIN links USING (person_id)
    JOIN recurring.labels AS partner ON partner.person_id = partner_id
    WHERE lowered.group_id < partner.group_id
    GROUP BY partner_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
