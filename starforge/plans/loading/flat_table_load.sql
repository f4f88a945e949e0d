SELECT row_number() OVER (ORDER BY line_id) AS id, * EXCLUDE (line_id) REPLACE (
           try_cast({{truncated_number(year)}} AS INTEGER) AS year,
           {{lenient_number(score)}} AS score,
           {{truncated_number(votes)}} AS votes,
           {{truncated_number(budget)}} AS budget,
           {{truncated_number(gross)}} AS gross,
           try_cast({{truncated_number(runtime)}} AS INTEGER) AS runtime
       )
FROM {{read_cleaned_files}}
