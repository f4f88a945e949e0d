WITH checked AS (
    SELECT row_id, concat_ws(',',
        CASE WHEN record.movie_name IS NULL THEN 'no_title' END,
        CASE WHEN record.score IS NULL AND {{cleaned(feed.score)}} IS NOT NULL
               OR record.votes IS NULL AND {{cleaned(feed.votes)}} IS NOT NULL
               OR record.budget IS NULL AND {{cleaned(feed.budget)}} IS NOT NULL
               OR record.gross IS NULL AND {{cleaned(feed.gross)}} IS NOT NULL
               OR record.runtime IS NULL AND {{cleaned(feed.runtime)}} IS NOT NULL
             THEN 'bad_number' END,
        CASE WHEN record.score NOT BETWEEN 0 AND 10 OR record.votes < 0 OR record.budget < 0
               OR record.gross < 0 OR record.runtime < 0 THEN 'out_of_range' END,
        CASE WHEN record.release_label IS NOT NULL AND full_date IS NULL THEN 'bad_date' END
    ) AS failed_rules
    FROM movie_feed AS feed
    JOIN {{feed_records}} AS record USING (row_id)
    JOIN {{repair_release_date}} USING (row_id)
)
SELECT row_id, failed_rules = '' AS passed, failed_rules FROM checked
