WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), @ascii_case), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, IF(len(words) < 2, words,
        list_distinct(list_transform(range(1, len(words)), lambda n: words[n] || ' ' || words[n + 1]))) AS shingles
    FROM split
), members AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other_id) AS component_id, min(other_id) = doc_id AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
