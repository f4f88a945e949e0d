-- Every non-null dimension value in the feed, with repeats.
WITH records AS MATERIALIZED {{feed_records}}
SELECT * FROM {{record_members}}
