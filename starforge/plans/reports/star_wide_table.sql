SELECT movie_id, movie_name, genre_name, rating_code, country_name, company_name, director, writer,
       star, release_label, full_date, release_year, release_month, release_day, quarter,
       score, votes, budget, gross, runtime
FROM {{wide_facts}}
