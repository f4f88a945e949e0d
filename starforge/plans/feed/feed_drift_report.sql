WITH sides AS (
    SELECT *, true AS in_feed FROM {{feed_records}}
    UNION ALL BY NAME
    SELECT *, false AS in_feed FROM {{wide_facts}}
), cells AS (
    SELECT in_feed,
           unnest(['score', 'votes', 'budget', 'gross', 'runtime',
                   'genre', 'rating', 'country', 'company']) AS column_name,
           unnest([{{known(score)}}]) AS fraction,
           unnest([NULL, {{known(votes)}}, {{known(budget)}}, {{known(gross)}},
                   {{known(runtime)}}]) AS whole,
           unnest([NULL, NULL, NULL, NULL, NULL,
                   genre_name, rating_code, country_name, company_name]) AS name
    FROM sides
), counts AS (
    SELECT column_name, fraction, whole, name,
           count(*) FILTER (in_feed) AS feed, count(*) FILTER (NOT in_feed) AS stored
    FROM cells WHERE fraction IS NOT NULL OR whole IS NOT NULL OR name IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT *, abs(sum(feed) OVER so_far / nullif(sum(feed) OVER overall, 0)
                  - sum(stored) OVER so_far / nullif(sum(stored) OVER overall, 0)) AS gap
    FROM counts
    WINDOW overall AS (PARTITION BY column_name),
           so_far AS (PARTITION BY column_name, name ORDER BY fraction, whole)
)
SELECT column_name, coalesce(sum(feed), 0)::BIGINT AS n_feed,
       coalesce(sum(stored), 0)::BIGINT AS n_stored,
       if(count(name) > 0, sum(gap) / 2, max(gap)) AS distance
FROM (SELECT unnest(['score', 'votes', 'budget', 'gross', 'runtime',
                     'genre', 'rating', 'country', 'company']) AS column_name)
LEFT JOIN gaps USING (column_name)
GROUP BY column_name
