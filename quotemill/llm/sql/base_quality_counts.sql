WITH words AS MATERIALIZED (
  SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), placed AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words
), windows AS (
  SELECT doc_id, place, word || ' ' || lead(word, 1) OVER text || ' ' || lead(word, 2) OVER text AS phrase
  FROM placed
  WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
  SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
  FROM (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
), lines AS (
  FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM words) WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       (SELECT count(*) - count(DISTINCT line) FROM lines WHERE lines.doc_id = words.doc_id) AS n_dup_lines,
       (SELECT count(DISTINCT place) FROM repeated WHERE repeated.doc_id = words.doc_id) AS n_repeat_words
FROM words
