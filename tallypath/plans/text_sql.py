"""DuckDB SQL equivalents of the text queries, run against views named after the source tables."""

TOKEN_PATTERN = r"[^ \t\n\x0B\f\r]+"


def tokenize_sql(text_col: str) -> str:
    return f"regexp_extract_all(coalesce({text_col}, ''), '{TOKEN_PATTERN}')"


WITH_COUNTS = f"""
WITH split_lines AS (
    SELECT doc, folder, line_id, {tokenize_sql("text")} AS words FROM corpus_lines
), tokens AS (
    SELECT doc, folder, line_id, unnest(range(len(words)))::INT AS position, unnest(words) AS token FROM split_lines
), hits AS (
    SELECT * RENAME (token AS keyword) FROM tokens WHERE token IN (SELECT keyword FROM index_keywords)
), counts AS (
    SELECT token, doc, count(*) AS n FROM tokens GROUP BY ALL
), keyword_counts AS (
    SELECT keyword, doc, count(*) AS n FROM hits GROUP BY ALL
), vocabulary AS (
    SELECT token, sum(n)::BIGINT AS hits, count(*) AS docs FROM counts GROUP BY token
), placed AS (
    SELECT folder, doc, line_id, token,
           row_number() OVER (PARTITION BY folder, doc ORDER BY line_id, position) - 1 AS place
    FROM tokens
)"""

_WITH_SEARCHES = f"""{WITH_COUNTS}, wanted AS (
    SELECT *, count(*) OVER (PARTITION BY search_id) AS n_wanted
    FROM (SELECT DISTINCT search_id, unnest({tokenize_sql("terms")}) AS token FROM saved_searches)
), barred AS (
    SELECT search_id, doc
    FROM (SELECT search_id, unnest({tokenize_sql("without_terms")}) AS token FROM saved_searches) JOIN counts USING (token)
)"""

WITH_REVISED_COUNTS = f"""{WITH_COUNTS}, winners AS (
    SELECT * FROM doc_revisions
    QUALIFY row_number() OVER (PARTITION BY folder, doc ORDER BY changed_at DESC, revision_id DESC) = 1
), revised_counts AS (
    SELECT keyword, folder, doc, count(*) AS n, revision_id
    FROM (SELECT folder, doc, revision_id, unnest({tokenize_sql("body")}) AS keyword FROM winners WHERE NOT deleted)
    SEMI JOIN index_keywords USING (keyword)
    GROUP BY ALL
)"""

_POSTINGS_TEXT_EXPR = "string_agg(doc || ' ' || n, ' ' ORDER BY n, doc) AS postings"
_POSTINGS_ARRAY_EXPR = "list({'n': n, 'doc': doc} ORDER BY n, doc) AS postings"


def _posting_blocks_sql(
    term_col: str, counts_table: str, postings_expr: str, block_size: int = 128
) -> str:
    return f"""{WITH_COUNTS}
SELECT {term_col}, block_no, {postings_expr}
FROM (
    SELECT *, ((row_number() OVER (PARTITION BY {term_col} ORDER BY n, doc) - 1) // {block_size})::INT AS block_no FROM {counts_table}
)
GROUP BY ALL
"""


TOKENS = f"{WITH_COUNTS} SELECT * FROM tokens"
KEYWORD_HITS = f"{WITH_COUNTS} SELECT * FROM hits"
TERM_FREQUENCIES = f"{WITH_COUNTS} SELECT * FROM counts"
LINE_KEYWORD_COUNTS = f"{WITH_COUNTS} SELECT keyword, folder, doc, line_id, count(*) AS n FROM hits GROUP BY ALL"
KEYWORD_INDEX = f"{WITH_COUNTS} SELECT keyword, {_POSTINGS_TEXT_EXPR} FROM keyword_counts GROUP BY keyword"
INDEX_BLOCKS = _posting_blocks_sql(
    "keyword", "keyword_counts", _POSTINGS_TEXT_EXPR, 100_000
)
TICKET_WORD_COUNTS = f"""{WITH_COUNTS}
SELECT token AS keyword, doc, n FROM counts WHERE token IN (SELECT unnest({tokenize_sql("text")}) FROM ticket_lines)
"""
POSTING_LISTS = _posting_blocks_sql("keyword", "keyword_counts", _POSTINGS_ARRAY_EXPR)
FORMATTED_POSTINGS = _posting_blocks_sql(
    "keyword", "keyword_counts", _POSTINGS_TEXT_EXPR
)
FULL_POSTING_LISTS = _posting_blocks_sql("token", "counts", _POSTINGS_ARRAY_EXPR)

TABLE_INVERTED_INDEX = f"""
SELECT keyword, {_POSTINGS_TEXT_EXPR}
FROM (
    SELECT keyword, doc, count(*) AS n
    FROM (SELECT 'doc' || doc_id || '.txt' AS doc, unnest({tokenize_sql("text")}) AS keyword FROM documents)
    WHERE keyword IN ('the', 'The', 'the.', 'der', 'que', 'TCP')
    GROUP BY ALL
)
GROUP BY keyword
"""

POSITIONAL_INDEX = f"""{WITH_COUNTS}
SELECT token, folder, doc, list(place ORDER BY place) AS positions FROM placed GROUP BY ALL
"""

_OUTER_PUNCTUATION_PATTERN = "'^[[:punct:]]+|[[:punct:]]+$'"
FOLDED_INDEX = f"""{WITH_COUNTS}
SELECT lower(regexp_replace(token, {_OUTER_PUNCTUATION_PATTERN}, '', 'g')) AS term, doc, count(*) AS n,
       count(*) FILTER (token IN (SELECT keyword FROM index_keywords)) AS exact_n
FROM tokens
WHERE term <> '' AND term IN (SELECT lower(regexp_replace(keyword, {_OUTER_PUNCTUATION_PATTERN}, '', 'g')) FROM index_keywords)
GROUP BY term, doc
"""

KEYWORD_STATISTICS = f"""{WITH_COUNTS}, per_doc AS (
    SELECT keyword, doc, count(*) AS n, count(DISTINCT (folder, line_id)) AS n_lines FROM hits GROUP BY ALL
)
SELECT keyword, coalesce(sum(n), 0)::BIGINT AS hits, coalesce(sum(n_lines), 0)::BIGINT AS n_lines,
       count(doc) AS docs, coalesce(max(n), 0) AS max_n
FROM (SELECT DISTINCT keyword FROM index_keywords WHERE keyword IS NOT NULL) LEFT JOIN per_doc USING (keyword)
GROUP BY keyword
"""

KEYWORD_TOP_DOCUMENTS = f"""{WITH_COUNTS}
SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY n DESC, doc)::INT AS rank, doc, n
FROM keyword_counts QUALIFY rank <= 10
"""

KEYWORD_CONCORDANCE = f"""{WITH_COUNTS}
SELECT folder, doc, line_id, position, keyword,
       coalesce(array_to_string(words[greatest(position - 2, 1):position], ' '), '') AS left_text,
       coalesce(array_to_string(words[position + 2:position + 4], ' '), '') AS right_text
FROM hits JOIN split_lines USING (folder, doc, line_id)
"""

# DuckDB's levenshtein operates on bytes, so single-character edits are enumerated by code point instead.
KEYWORD_NEAR_MISSES = f"""{WITH_COUNTS}, keywords AS (
    SELECT DISTINCT keyword FROM index_keywords WHERE keyword <> ''
), keyword_gaps AS (
    SELECT keyword, i, left(keyword, i) || substr(keyword, i + 2) AS rest
    FROM (SELECT keyword, unnest(range(length(keyword))) AS i FROM keywords)
), token_gaps AS (
    SELECT token, i, left(token, i) || substr(token, i + 2) AS rest
    FROM (SELECT token, unnest(range(length(token))) AS i FROM vocabulary)
), pairs AS (
    SELECT keyword, token FROM keyword_gaps JOIN token_gaps USING (i, rest) WHERE keyword <> token
    UNION SELECT keyword, rest FROM keyword_gaps
    UNION SELECT keyword, token FROM keywords JOIN token_gaps ON rest = keyword
)
SELECT keyword, token, hits, docs FROM pairs JOIN vocabulary USING (token)
"""

KEYWORD_COOCCURRENCE = f"""{WITH_COUNTS}, held AS (
    SELECT keyword, doc, count(*) OVER (PARTITION BY keyword) AS alone FROM keyword_counts
)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS docs,
       count(*) * (SELECT count(DISTINCT doc) FROM corpus_lines) / max(a.alone * b.alone) AS lift
FROM held a JOIN held b ON a.doc = b.doc AND a.keyword < b.keyword
GROUP BY 1, 2
"""

INDEX_UPSERT = f"""{WITH_REVISED_COUNTS}
SELECT keyword, doc, sum(old_n)::BIGINT AS old_n, sum(new_n)::BIGINT AS new_n
FROM (
    SELECT keyword, doc, 1 AS old_n, if(revision_id IS NULL, 1, 0) AS new_n
    FROM hits LEFT JOIN winners USING (folder, doc)
    UNION ALL SELECT keyword, doc, 0, n FROM revised_counts
)
GROUP BY keyword, doc
"""

SEARCH_BOOLEAN = f"""{_WITH_SEARCHES}
SELECT search_id, doc, sum(n)::BIGINT AS hits
FROM wanted JOIN counts USING (token) ANTI JOIN barred USING (search_id, doc)
GROUP BY search_id, doc HAVING count(*) = max(n_wanted)
"""

SEARCH_RANKED = f"""{_WITH_SEARCHES}, lengths AS (
    SELECT doc, sum(n) / avg(sum(n)) OVER () AS relative_length, count(*) OVER () AS n_docs FROM counts GROUP BY doc
), scores AS (
    SELECT search_id, doc,
           sum(ln(1 + (n_docs - docs + 0.5) / (docs + 0.5)) * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * relative_length)))
           AS score
    FROM wanted JOIN counts USING (token) JOIN vocabulary USING (token) JOIN lengths USING (doc)
    ANTI JOIN barred USING (search_id, doc)
    GROUP BY search_id, doc
)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, doc)::INT AS rank, doc, score
FROM scores QUALIFY rank <= 10
"""

SEARCH_PHRASE = f"""{WITH_COUNTS}, phrases AS (
    SELECT search_id, {tokenize_sql("terms")} AS phrase FROM saved_searches
), onward AS (
    SELECT *, list(token) OVER (
        PARTITION BY folder, doc ORDER BY place
        ROWS BETWEEN CURRENT ROW AND (SELECT coalesce(max(len(phrase)), 0) FROM phrases) FOLLOWING
    ) AS words
    FROM placed
)
SELECT search_id, folder, doc, count(*) AS matches, min(line_id) AS first_line_id
FROM phrases JOIN onward ON phrase[1] = token WHERE words[1:len(phrase)] = phrase
GROUP BY ALL
"""

SEARCH_PROXIMITY = f"""{_WITH_SEARCHES}, needs AS (
    SELECT a.search_id, a.n_wanted, folder, doc, place AS start_position, b.token
    FROM wanted a JOIN placed USING (token) JOIN wanted b ON a.search_id = b.search_id WHERE a.n_wanted > 1
), passages AS (
    SELECT search_id, needs.folder, needs.doc, max(place) - start_position + 1 AS span, start_position
    FROM needs ASOF JOIN placed
      ON needs.folder = placed.folder AND needs.doc = placed.doc AND needs.token = placed.token
     AND start_position <= place
    GROUP BY search_id, needs.folder, needs.doc, start_position HAVING count(*) = max(n_wanted)
)
SELECT * FROM passages QUALIFY row_number() OVER (PARTITION BY search_id, folder, doc ORDER BY span, start_position) = 1
"""

VOCABULARY_RANKS = f"""{WITH_COUNTS}
SELECT *, row_number() OVER by_hits AS rank, sum(hits) OVER by_hits / sum(hits) OVER () AS coverage
FROM vocabulary WINDOW by_hits AS (ORDER BY hits DESC, token)
"""

DISTINCTIVE_TERMS = f"""{WITH_COUNTS}, scores AS (
    SELECT doc, token, n * ln((SELECT count(DISTINCT doc) FROM counts) / docs) AS score
    FROM counts JOIN vocabulary USING (token)
)
SELECT doc, row_number() OVER (PARTITION BY doc ORDER BY round(score, 6) DESC, token)::INT AS rank, token, score
FROM scores QUALIFY rank <= 5
"""

CITATION_DISTANCES = f"""{WITH_COUNTS}, names AS (
    SELECT DISTINCT doc FROM corpus_lines
), citations AS (
    SELECT doc AS src, token AS dst FROM counts WHERE token <> doc AND token IN (SELECT doc FROM names)
), chains AS (
    WITH RECURSIVE reached(doc, hops) USING KEY (doc) AS (
        SELECT 'journal.txt', 0
        UNION ALL
        SELECT dst, min(hops) + 1 FROM reached JOIN citations ON doc = src
        WHERE dst NOT IN (SELECT doc FROM recurring.reached) GROUP BY dst
    )
    SELECT * FROM reached
)
SELECT doc, (SELECT count(*) FROM citations WHERE src = doc) AS cites,
       (SELECT count(*) FROM citations WHERE dst = doc) AS cited_by, hops
FROM names LEFT JOIN chains USING (doc)
"""
