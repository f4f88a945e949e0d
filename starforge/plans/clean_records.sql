-- The table "delivered", of row_id and the standard text columns, as warehouse records.
SELECT row_id,
       {{cleaned(name)}} AS movie_name,
       {{cleaned(genre)}} AS genre_name,
       {{cleaned(rating)}} AS rating_code,
       {{cleaned(country)}} AS country_name,
       {{cleaned(company)}} AS company_name,
       {{cleaned(director)}} AS director,
       {{cleaned(writer)}} AS writer,
       {{cleaned(star)}} AS star,
       {{cleaned(released)}} AS release_label,
       {{lenient_number(score)}} AS score,
       {{truncated_number(votes)}} AS votes,
       {{truncated_number(budget)}} AS budget,
       {{truncated_number(gross)}} AS gross,
       try_cast({{truncated_number(runtime)}} AS INTEGER) AS runtime
FROM delivered
