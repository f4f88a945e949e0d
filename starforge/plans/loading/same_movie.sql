-- Whether the rows "record" and "fact" have one natural key.
record.movie_name IS NOT DISTINCT FROM fact.movie_name
AND record.director IS NOT DISTINCT FROM fact.director
AND record.release_label IS NOT DISTINCT FROM fact.release_label
