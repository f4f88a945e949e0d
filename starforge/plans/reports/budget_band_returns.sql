SELECT genre_name, ('1' || repeat('0', length(budget::VARCHAR) - 1))::BIGINT AS band_from,
       count(*) AS n_movies, count(*) FILTER (gross > budget) AS n_profitable,
       median(multiple) AS median_multiple, sum(gross) / sum(budget) AS pooled_multiple
FROM {{priced_facts}}
GROUP BY genre_name, band_from
