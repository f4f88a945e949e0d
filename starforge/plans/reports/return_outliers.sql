WITH quartiles AS (
    SELECT genre_name, list(multiple ORDER BY multiple) AS sorted,
           sorted[(count(*) + 3) // 4] AS q1, sorted[(3 * count(*) + 3) // 4] AS q3
    FROM {{priced_facts}}
    GROUP BY genre_name
)
SELECT movie_id, genre_name, multiple, q1, q3,
       CASE WHEN multiple < q1 / pow(q3 / q1, 1.5) THEN 'low'
            WHEN multiple > q3 * pow(q3 / q1, 1.5) THEN 'high' END AS side
FROM {{priced_facts}} JOIN quartiles USING (genre_name)
WHERE side IS NOT NULL
