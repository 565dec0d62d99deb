WITH split AS MATERIALIZED (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS triple
    FROM placed
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, place + unnest([0, 1, 2]) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT (base_failed OR 10 * n_symbols > n_words OR n_dup_lines > 2 AND 10 * n_dup_lines > 3 * len(lines)
        OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words
        OR 5 * len(list_filter(words, lambda word: NOT regexp_matches(word, '\p{L}'))) > n_words
        OR 2 * len(regexp_extract_all(body, '\p{Lu}')) > word_chars) AS kept
FROM split LEFT JOIN covered USING (doc_id)
