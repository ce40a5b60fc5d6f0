WITH texts AS (
  SELECT false AS is_item, doc_id AS id, text FROM documents
  UNION ALL
  SELECT true, item_id, text FROM benchmark
), words AS MATERIALIZED (
  SELECT is_item, id, row_number() OVER () AS text_number,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts
), placed AS (
  SELECT * EXCLUDE (words), len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words
), ahead AS MATERIALIZED (
  SELECT *, list(word) OVER (PARTITION BY text_number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
  FROM placed
), windows AS MATERIALIZED (
  SELECT id AS item_id, words FROM ahead WHERE is_item AND len(words) = least(n_words, 10)
), tried AS (
  SELECT id, place, words[1:width] AS words
  FROM ahead, (SELECT DISTINCT len(words) AS width FROM windows)
  WHERE NOT is_item
), hits AS (
  SELECT id, item_id, unnest(range(place, place + len(words))) AS place FROM tried JOIN windows USING (words)
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM words WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
