WITH unseen AS (
    SELECT release_label, min(row_id) AS first_row
    FROM {{feed_records}} ANTI JOIN dim_date USING (release_label)
    WHERE release_label IS NOT NULL
    GROUP BY release_label
)
SELECT *, false AS is_new FROM dim_date
UNION ALL
SELECT (SELECT coalesce(max(date_id), 0) FROM dim_date) + row_number() OVER (ORDER BY first_row),
       {{label_date(release_label)}} AS parsed, year(parsed)::INT, month(parsed)::INT,
       day(parsed)::INT, quarter(parsed)::INT, release_label, true
FROM unseen
