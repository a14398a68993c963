WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER later, lead(word, 2) OVER later) AS shingle
    FROM placed
    WINDOW later AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(total - 2, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL),
links AS (
    SELECT one, other
    FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, links.other FROM reachable JOIN links ON one = reachable.other)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
