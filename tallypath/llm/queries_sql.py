"""DuckDB reference SQL for the predefined queries whose results can be expressed in SQL."""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT
        doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT src, dst
    FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), linked AS (
    SELECT
        *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked
"""

WORD_LIKELIHOODS_SQL = r"""
WITH tokens AS (
    SELECT doc_id, fold = 2 AS held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), '')) AS token
    FROM (
        -- CRC-32, a bit at a time.
        SELECT *, xor(list_reduce(
            flatten([[(ascii(digit) >> place & 1)::BIGINT FOR place IN range(8)] FOR digit IN split(doc_id::TEXT, '')]),
            lambda crc, bit: xor(crc >> 1, 3988292384 * xor(crc & 1, bit)),
            4294967295
        ), 4294967295) % 7 AS fold
        FROM documents
    )
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known,
       (SELECT coalesce(sum(uses), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(uses, 0) + 1) / (SELECT coalesce(sum(uses), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(split('ABCDE', '')) AS letters (letter)
    WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS letter, split(filter_order, '')[:step - 1] AS earlier
    FROM orders, range(1, 6) AS numbers (step)
    WHERE length(filter_order) = 5
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality = 1 AS good, toxic = 1 AS toxic, list_distinct([
        if(len(words) < 50, 'A', NULL),
        if(100 * list_unique(words) < 65 * len(words), 'B', NULL),
        if(100 * length(regexp_replace(body, '[^A-Z]', '', 'g')) > 5 * length(body), 'C', NULL),
        if(regexp_matches(body, '[#$%&*|]'), 'D', NULL),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', NULL)
    ]) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), counted AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (NOT fails AND NOT gone) AS kept,
           count(*) FILTER (fails AND NOT gone) AS removed,
           count(*) FILTER (fails AND gone) AS redundant,
           count(*) FILTER (failed = [letter]) AS unique_fails,
           count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
           count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost
    FROM (SELECT *, list_contains(failed, letter) AS fails, list_has_any(failed, earlier) AS gone FROM judged, steps)
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
"""
