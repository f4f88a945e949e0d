WITH fields AS (
    SELECT ['director', 'writer', 'star', 'country', 'company', 'runtime'] AS names
), compared AS (
    SELECT unnest((SELECT names FROM fields)) AS field_name,
           unnest([t.director, t.writer, t.star, t.country, t.company, t.runtime]) AS truth,
           unnest([c.director, c.writer, c.star, c.country, c.company, c.runtime]) AS kept
    FROM {{ingest_quoted_fields}} AS t LEFT JOIN {{clean_raw_movies}} AS c USING (line_id)
)
SELECT field_name,
       count(truth) AS n_present,
       count(truth) FILTER (kept IS NULL) AS n_rejected,
       count(truth) FILTER (kept = truth) AS n_equal,
       count(truth) FILTER (
           kept <> truth AND kept = if(field_name = 'runtime', '0', 'not mentioned')
       ) AS n_filled,
       n_present - n_rejected - n_equal - n_filled AS n_altered
FROM (SELECT unnest(names) AS field_name FROM fields) LEFT JOIN compared USING (field_name)
GROUP BY field_name
