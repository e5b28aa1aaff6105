"""Citation graph of documents that mention one another by name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypath.operators.graph.distances import hop_counts
from tallypath.operators.graph.edges import vertex_degrees
from tallypath.operators.joins import Lookup
from tallypath.operators.text.index import tokenize
from tallypath.runtime.lineage import cut

ENDING_CHARACTERS, ENDING_HASHES = 4, 2**12


def citation_distances(lines: DataFrame, origin: str) -> DataFrame:
    """Return `(doc, cites, cited_by, hops)`: each document's out-degree, in-degree and hop count from `origin`."""
    doc_names = Lookup(lines.selectExpr("doc AS token").distinct(), "token")
    candidates = (
        tokenize(lines)
        .filter(_suffix_prefilter(doc_names.rows, "token"))
        .select("doc", "token")
    )
    mentions = doc_names.join(cut(candidates.distinct()), "left_semi").select(
        "doc", "token"
    )
    # Add self-loops so that every document is a vertex. They do not affect neighbour or hop counts.
    edges = cut(
        mentions.union(doc_names.rows.select("token", "token"))
        .toDF("src", "dst")
        .distinct()
    )
    return (
        vertex_degrees(edges)
        .join(hop_counts(edges, origin), "vertex")
        .selectExpr(
            "vertex AS doc",
            "out_neighbours AS cites",
            "in_neighbours AS cited_by",
            "hops",
        )
    )


def _suffix_prefilter(doc_names: DataFrame, column: str) -> Column:
    """Build a bounded-size predicate on suffix hashes that matches every document name.

    Document names have few distinct suffixes, so the predicate rejects most other tokens.
    """
    suffix_hash = F.pmod(
        F.hash(F.right(column, F.lit(ENDING_CHARACTERS))), F.lit(ENDING_HASHES)
    )
    return suffix_hash.isin(doc_names.agg(F.collect_set(suffix_hash)).first()[0])
