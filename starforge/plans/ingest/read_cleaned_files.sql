SELECT line_id, c['name'] AS name, c['rating'] AS rating, c['genre'] AS genre, c['year'] AS year,
       c['released'] AS released, c['score'] AS score, c['votes'] AS votes,
       c['director'] AS director, c['writer'] AS writer, c['star'] AS star,
       c['country'] AS country, c['budget'] AS budget, c['gross'] AS gross,
       c['company'] AS company, c['runtime'] AS runtime
FROM (
    SELECT line_id, map_from_entries(list((column_name, value))) AS c
    FROM {{csv_cells}}
    GROUP BY line_id
)
