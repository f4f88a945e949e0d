SELECT row_id, score, votes, budget, gross, runtime FROM {{feed_records}}
