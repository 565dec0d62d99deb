WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        unnest(regexp_split_to_array(translate(coalesce(text, ''), @ascii_case), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), places AS MATERIALIZED (
    SELECT lang, unnest(words) AS x, unnest(words[2:]) AS y, unnest(words[3:]) AS z FROM split
), counts AS MATERIALIZED (
    SELECT lang, x AS phrase, count(*) AS f FROM places GROUP BY ALL
    UNION ALL SELECT lang, x || ' ' || y, count(*) FROM places WHERE y IS NOT NULL GROUP BY ALL HAVING count(*) >= 10
    UNION ALL
    SELECT lang, x || ' ' || y || ' ' || z, count(*) FROM places WHERE z IS NOT NULL GROUP BY ALL HAVING count(*) >= 10
), cuts AS MATERIALIZED (
    SELECT lang, phrase, a, k, array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS tail
    FROM (SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words FROM counts), (VALUES (1), (2)) AS cut(k)
    WHERE k < len(words)
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, heads.f AS l, tails.f AS r,
        CAST(1000000::HUGEINT * a * a // (heads.f::HUGEINT * tails.f) AS BIGINT) AS score
    FROM cuts
    LEFT JOIN counts AS heads ON heads.lang = cuts.lang AND heads.phrase = head
    LEFT JOIN counts AS tails ON tails.lang = cuts.lang AND tails.phrase = tail
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
), enclosed AS (
    SELECT lang, phrase, max(a) AS longer FROM (SELECT lang, unnest([head, tail]) AS phrase, a FROM cuts) GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, encode(phrase)) AS rank,
    phrase, a, l, r, n, score
FROM scored
LEFT JOIN enclosed USING (lang, phrase)
LEFT JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
WHERE 100 * coalesce(longer, 0) < 50 * a
QUALIFY rank <= 2000
