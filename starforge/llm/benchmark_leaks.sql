WITH docs AS (
    SELECT doc_id, {{plain_words(text)}} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {{plain_words(text)}} AS words FROM benchmark
), windows AS (
    SELECT item_id, width, array_to_string(words[start:start + width - 1], ' ') AS phrase
    FROM (SELECT *, least(len(words), 10) AS width,
                 unnest(range(1, len(words) - least(len(words), 10) + 2)) AS start
          FROM items WHERE len(words) > 0)
), runs AS (
    SELECT doc_id, width,
           unnest(list_transform(range(1, len(words) - width + 2),
                                 lambda n: array_to_string(words[n:n + width - 1], ' '))) AS phrase,
           unnest(range(1, len(words) - width + 2)) AS start
    FROM docs, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
          FROM runs JOIN windows USING (width, phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(list_count(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
