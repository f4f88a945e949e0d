SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_rows,
       count(*) - count(updated_at) AS n_undated,
       count(*) FILTER (received_at - INTERVAL 24 HOUR > updated_at) AS n_late,
       count(*) FILTER (updated_at > received_at) AS n_ahead,
       count(*) FILTER (
           list_count([genre_name, rating_code, record.director, record.star, release_label]) < 5
       ) AS n_incomplete
FROM movie_feed JOIN {{feed_records}} AS record USING (row_id)
GROUP BY hour_start
