SELECT release_label, n_rows, {{label_date(release_label)}} AS full_date,
       year(full_date)::INT AS release_year, month(full_date)::INT AS release_month,
       day(full_date)::INT AS release_day, quarter(full_date)::INT AS quarter
FROM (SELECT release_label, count(*) AS n_rows FROM {{feed_records}} GROUP BY ALL)
WHERE release_label IS NOT NULL
