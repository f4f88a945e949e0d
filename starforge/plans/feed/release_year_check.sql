WITH dated AS (
    SELECT row_id, release_label, full_date AS own_date,
           regexp_extract(release_label, '(?:^|[^0-9])([1-9][0-9]{3})(?:[^0-9]|$)', 1) AS digits,
           coalesce(year(own_date), try_cast(digits AS INTEGER))::INTEGER AS label_year,
           try_cast({{truncated_number(release_year)}} AS INTEGER) AS stated,
           if(stated > 0, stated, NULL) AS stated_year
    FROM movie_feed JOIN {{repair_release_date}} USING (row_id)
)
SELECT row_id, release_label, label_year, stated_year,
       coalesce(own_date, {{label_date(release_label || ', ' || stated_year)}}) AS full_date,
       CASE WHEN label_year = stated_year THEN 'consistent'
            WHEN label_year <> stated_year THEN 'conflict'
            WHEN label_year IS NOT NULL THEN 'unstated'
            WHEN full_date IS NOT NULL THEN 'completed'
            ELSE 'undated'
       END AS status
FROM dated
