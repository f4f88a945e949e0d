WITH rejoined AS (
    SELECT row_id, nullif({{cleaned(release_year_and_country)}}, 'not mentioned') AS rest,
           regexp_replace({{cleaned(release_date)}} || coalesce(', ' || rest, ''), '"$', '') AS text
    FROM movie_feed
)
SELECT row_id,
       {{cleaned(regexp_replace(text, '\([^()]*\)$', ''))}} AS release_label,
       {{cleaned(regexp_extract(text, '\(([^()]*)\)$', 1))}} AS release_country,
       {{label_date(release_label)}} AS full_date
FROM rejoined
