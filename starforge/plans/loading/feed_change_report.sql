WITH compared AS (
    SELECT row_id, movie_id, concat_ws(',',
        CASE WHEN record.genre_name IS DISTINCT FROM fact.genre_name THEN 'genre' END,
        CASE WHEN record.rating_code IS DISTINCT FROM fact.rating_code THEN 'rating' END,
        CASE WHEN record.country_name IS DISTINCT FROM fact.country_name THEN 'country' END,
        CASE WHEN record.company_name IS DISTINCT FROM fact.company_name THEN 'company' END,
        CASE WHEN record.writer IS DISTINCT FROM fact.writer THEN 'writer' END,
        CASE WHEN record.star IS DISTINCT FROM fact.star THEN 'star' END,
        CASE WHEN record.score IS DISTINCT FROM fact.score THEN 'score' END,
        CASE WHEN record.votes IS DISTINCT FROM fact.votes THEN 'votes' END,
        CASE WHEN record.budget IS DISTINCT FROM fact.budget THEN 'budget' END,
        CASE WHEN record.gross IS DISTINCT FROM fact.gross THEN 'gross' END,
        CASE WHEN record.runtime IS DISTINCT FROM fact.runtime THEN 'runtime' END
    ) AS differences
    FROM {{last_records}} AS record LEFT JOIN {{wide_facts}} AS fact ON {{same_movie}}
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY movie_id DESC) = 1
)
SELECT row_id, movie_id,
       CASE WHEN movie_id IS NULL THEN 'new' WHEN differences = '' THEN 'unchanged'
            ELSE 'changed' END AS status,
       if(status = 'changed', differences, '') AS changed_columns
FROM compared
