-- The end of a text is the token ' ', which no word can be. The view `training` has the ids that are learned from.
WITH tokens AS MATERIALIZED (
  SELECT doc_id,
         unnest(list_append(regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+'), ' ')) AS token
  FROM documents
), counts AS MATERIALIZED (
  SELECT token, count(*) AS seen FROM tokens SEMI JOIN training USING (doc_id) GROUP BY token
), totals AS (
  SELECT coalesce(sum(seen), 0)::BIGINT AS total, count(*) AS different FROM counts
)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, total AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5) / (total + 0.5 * (different + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, total
