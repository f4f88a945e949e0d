SELECT movie_id AS id, {{one_line_field(movie_name)}} AS name,
       {{one_line_field(rating_code)}} AS rating, {{one_line_field(genre_name)}} AS genre,
       release_year AS year, {{one_line_field(release_label)}} AS released,
       if(isfinite(score), score, NULL) AS score, votes,
       {{one_line_field(director)}} AS director, {{one_line_field(writer)}} AS writer,
       {{one_line_field(star)}} AS star, {{one_line_field(country_name)}} AS country,
       budget, gross, {{one_line_field(company_name)}} AS company, runtime
FROM {{wide_facts}}
