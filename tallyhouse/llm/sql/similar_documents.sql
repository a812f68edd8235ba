-- The lowest id that each document reaches by links of at least 90 percent on sets of three-word shingles.
WITH RECURSIVE sets AS (
    SELECT DISTINCT doc_id, translate(shingle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM (
        SELECT doc_id,
               unnest([array_to_string(words[place:place + 2], ' ') FOR place IN range(1, greatest(len(words) - 1, 2))])
                   AS shingle
        FROM document_words
        WHERE len(words) > 0
    )
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_shingles FROM sets
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 90 * (one.n_shingles + other.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, (SELECT count(*) FROM sets WHERE sets.doc_id = reached.doc_id) AS n_shingles,
       min(other_id) AS component_id
FROM reached
GROUP BY doc_id
