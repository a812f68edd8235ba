-- A word goes if one of the 50-word windows that cover it also occurs in a document with a lower id.
WITH placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM document_words
), windows AS (
    SELECT *, CASE WHEN place + 49 <= n_words THEN string_agg(word, ' ') OVER onward END AS passage
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
