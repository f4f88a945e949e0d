SELECT genre_name, count(*) AS n_movies, regr_slope(ln(gross), ln(budget)) AS slope,
       regr_intercept(ln(gross), ln(budget)) AS intercept,
       CASE WHEN count(DISTINCT gross) > 1 THEN regr_r2(ln(gross), ln(budget)) END AS r_squared
FROM {{priced_facts}}
GROUP BY genre_name
HAVING count(DISTINCT budget) > 1
