-- The last feed record of each natural key.
SELECT * FROM {{feed_records}}
QUALIFY row_id = max(row_id) OVER (PARTITION BY movie_name, director, release_label)
