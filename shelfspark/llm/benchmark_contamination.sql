-- The words of each document that lie in a window of a benchmark item. Ids must be unique.
WITH split AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL
          SELECT true, item_id, text FROM benchmark)
), placed AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed
), passages AS (
    SELECT id AS item_id, run AS passage FROM runs WHERE is_item AND (place = 0 OR place + 13 <= n_words)
), stretches AS (
    SELECT id AS doc_id, place, size, run[:size] AS passage
    FROM runs, (SELECT DISTINCT len(passage) AS size FROM passages)
    WHERE NOT is_item AND place + size <= n_words
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit FROM stretches JOIN passages USING (passage)
), totals AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM hits
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN totals ON id = doc_id
WHERE NOT is_item
