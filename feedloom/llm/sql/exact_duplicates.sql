WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size,
    doc_id = min(doc_id) OVER equals AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW equals AS (PARTITION BY content)
