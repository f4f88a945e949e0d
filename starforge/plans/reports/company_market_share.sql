SELECT release_year, company_name, sum(gross)::BIGINT AS total_gross,
       total_gross / sum(total_gross) OVER market AS share,
       (row_number() OVER ranking)::INT AS place,
       sum(total_gross) OVER ranking / sum(total_gross) OVER market AS cumulative_share
FROM {{wide_facts}}
WHERE gross > 0 AND release_year IS NOT NULL AND company_name <> 'not mentioned'
GROUP BY release_year, company_id, company_name
WINDOW market AS (PARTITION BY release_year),
       ranking AS (PARTITION BY release_year ORDER BY sum(gross) DESC, company_id)
