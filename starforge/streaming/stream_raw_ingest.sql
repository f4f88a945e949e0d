SELECT lines.file_id,
       count(*) - count(repaired.line_id) AS n_skipped,
       count(repaired.line_id) - count(reason) AS n_accepted,
       count(reason) AS n_rejected,
       count(*) FILTER (reason IS NULL AND gross = 0) AS n_without_gross,
       max(gross) FILTER (reason IS NULL) AS max_gross
FROM raw_movie_lines AS lines
LEFT JOIN {{repaired_lines}} AS repaired ON lines.line_id = repaired.line_id
GROUP BY lines.file_id
