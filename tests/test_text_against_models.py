"""Compare the predefined text queries with pure-Python reference implementations at the smallest scale factor."""

import math
import re
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest

from tallypath.operators.text import vocabulary
from tallypath.plans import text
from tallypath.sources.tables import read_table
from tests import models
from tests.support import collect_sorted


def tokenize(line):
    return re.findall(r"[^ \t-\r]+", line or "")


class Corpus:
    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.keywords = {row["keyword"] for row in self.rows("index_keywords")}
        self.lines = {
            (r["folder"], r["doc"], r["line_id"]): tokenize(r["text"])
            for r in self.rows("corpus_lines")
        }
        self.docs = defaultdict(Counter)
        for (_, doc, _), tokens in self.lines.items():
            self.docs[doc].update(tokens)
        self.spread = Counter(
            token for counts in self.docs.values() for token in counts
        )
        self.size = sum(map(bool, self.docs.values()))

    def rows(self, table_name):
        return pq.read_table(f"{self.data_dir}/{table_name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def corpus(data_root):
    return Corpus(f"{data_root}/sf0.001")


def top_k_by_score(scores, k):
    """Return the top `k` as `(rank, name, score)`, ranked by score rounded to six decimals with ties broken by name."""
    names = sorted(scores, key=lambda name: (-round(scores[name], 6), name))[:k]
    return [
        (rank, name, pytest.approx(scores[name])) for rank, name in enumerate(names, 1)
    ]


def test_term_counts_and_ranks_match_reference(spark, corpus):
    frequencies = sorted(
        (token, doc, n)
        for doc, counts in corpus.docs.items()
        for token, n in counts.items()
    )
    assert collect_sorted(text.term_frequencies(spark, corpus.data_dir)) == frequencies
    line_counts = Counter(
        (token, *line_key)
        for line_key, tokens in corpus.lines.items()
        for token in tokens
        if token in corpus.keywords
    )
    assert collect_sorted(text.line_keyword_counts(spark, corpus.data_dir)) == sorted(
        (*key, n) for key, n in line_counts.items()
    )
    totals = sorted(
        sum(corpus.docs.values(), Counter()).items(),
        key=lambda item: (-item[1], item[0]),
    )
    cumulative_counts = list(accumulate(n for _, n in totals))
    ranks = [
        (
            token,
            n,
            corpus.spread[token],
            i + 1,
            cumulative_counts[i] / cumulative_counts[-1],
        )
        for i, (token, n) in enumerate(totals)
    ]
    assert collect_sorted(text.vocabulary_ranks(spark, corpus.data_dir)) == sorted(
        ranks
    )


def test_keyword_reports_match_reference(spark, corpus):
    assert collect_sorted(text.keyword_top_documents(spark, corpus.data_dir)) == [
        (keyword, *ranked_row)
        for keyword in sorted(corpus.keywords - {None})
        for ranked_row in top_k_by_score(
            {
                doc: counts[keyword]
                for doc, counts in corpus.docs.items()
                if counts[keyword]
            },
            10,
        )
    ]
    assert collect_sorted(text.keyword_concordance(spark, corpus.data_dir)) == [
        (
            *line_key,
            pos,
            token,
            " ".join(tokens[:pos][-3:]),
            " ".join(tokens[pos + 1 : pos + 4]),
        )
        for line_key, tokens in sorted(corpus.lines.items())
        for pos, token in enumerate(tokens)
        if token in corpus.keywords
    ]


def test_distinctive_terms_match_reference_tf_idf(spark, corpus):
    assert collect_sorted(text.distinctive_terms(spark, corpus.data_dir)) == [
        (doc, *ranked_row)
        for doc, counts in sorted(corpus.docs.items())
        for ranked_row in top_k_by_score(
            {
                token: n * math.log(corpus.size / corpus.spread[token])
                for token, n in counts.items()
            },
            5,
        )
    ]


def test_ranked_search_matches_reference_bm25(spark, corpus):
    avg_doc_length = (
        sum(counts.total() for counts in corpus.docs.values()) / corpus.size
    )

    def bm25(term, counts):
        idf = math.log(
            1 + (corpus.size - corpus.spread[term] + 0.5) / (corpus.spread[term] + 0.5)
        )
        return (
            idf
            * 2.2
            * counts[term]
            / (counts[term] + 1.2 * (0.25 + 0.75 * counts.total() / avg_doc_length))
        )

    expected = []
    for search in sorted(
        corpus.rows("saved_searches"), key=lambda row: row["search_id"]
    ):
        query_terms, excluded_terms = set(tokenize(search["terms"])), set(
            tokenize(search["without_terms"])
        )
        matching_docs = {
            doc: counts
            for doc, counts in corpus.docs.items()
            if query_terms & counts.keys() and not excluded_terms & counts.keys()
        }
        scores = {
            doc: sum(bm25(term, counts) for term in query_terms)
            for doc, counts in matching_docs.items()
        }
        expected += [
            (search["search_id"], *ranked_row)
            for ranked_row in top_k_by_score(scores, 10)
        ]
    assert collect_sorted(text.search_ranked(spark, corpus.data_dir)) == expected


def test_citation_distances_match_reference(spark, corpus):
    edges = [
        (doc, cited_doc, 1)
        for doc, counts in corpus.docs.items()
        for cited_doc in corpus.docs
        if doc != cited_doc in counts
    ]
    out_degree, in_degree = (
        Counter(edge[endpoint] for edge in edges) for endpoint in (0, 1)
    )
    hops = models.distances(
        [*edges, (text.JOURNAL_DOC, text.JOURNAL_DOC, 0)], text.JOURNAL_DOC
    )
    expected = [
        (doc, out_degree[doc], in_degree[doc], hops.get(doc))
        for doc in sorted(corpus.docs)
    ]
    assert collect_sorted(text.citation_distances(spark, corpus.data_dir)) == expected


def test_keyword_suggestions_from_tickets_match_reference(spark, corpus):
    bigram_counts = Counter(
        bigram
        for row in corpus.rows("ticket_lines")
        for bigram in pairwise(tokenize(row["text"]))
    )
    left_counts = Counter()
    right_counts = Counter()
    context_vectors = defaultdict(dict)
    total = bigram_counts.total()
    for (left, right), n in bigram_counts.items():
        left_counts[left] += n
        right_counts[right] += n
    for (left, right), n in bigram_counts.items():
        if (lift := (n - 1) / left_counts[left] * total / right_counts[right] / 5) > 1:
            context_vectors[left][">", right] = context_vectors[right]["<", left] = (
                math.log(lift)
            )
    expected = []
    for keyword in corpus.keywords & context_vectors.keys():
        keyword_vector, cosines = context_vectors[keyword], {}
        for token, token_vector in context_vectors.items():
            if (
                token not in corpus.keywords
                and len(shared_contexts := keyword_vector.keys() & token_vector.keys())
                >= 2
            ):
                dot_product = sum(
                    keyword_vector[context] * token_vector[context]
                    for context in shared_contexts
                )
                cosines[token] = (
                    dot_product
                    / math.hypot(*keyword_vector.values())
                    / math.hypot(*token_vector.values())
                )
        expected += [(keyword, token) for _, token, _ in top_k_by_score(cosines, 10)]
    tickets_df = read_table(spark, corpus.data_dir, "ticket_lines")
    suggestions_df = vocabulary.suggest_keywords(
        tickets_df, text.keywords(spark, corpus.data_dir)
    )
    assert expected and collect_sorted(
        suggestions_df.select("keyword", "token")
    ) == sorted(expected)
