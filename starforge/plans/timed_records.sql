-- The feed's records with the time they were stated, or else the time they arrived.
SELECT records.*, coalesce(updated_at, received_at) AS as_of
FROM {{feed_records}} AS records JOIN movie_feed USING (row_id)
