SELECT DISTINCT * EXCLUDE (row_id, received_at) FROM movie_feed
