"""Audit the overlap between document filters by counting what each one removes under every possible ordering."""

import json
from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallypath.llm.columns import MAX_ID, text_or_empty, unnest_columns
from tallypath.llm.term_matrix import TermMatrix
from tallypath.operators.joins import Lookup
from tallypath.runtime.lineage import checkpoint_and_clean_shuffle

FILTERS = ("A", "B", "C", "D", "E")
MAX_FILTERS = 6


def flag_filter_failures(
    docs: DataFrame,
    *passthrough_cols: str,
    min_words: int = 50,
    min_distinct_pct: int = 65,
    max_capitals_pct: int = 5,
    symbol_pattern: str = r"[#$%&*|]",
) -> DataFrame:
    """Return `(doc_id, *passthrough_cols, A, B, C, D, E)`, flagging which of five filters each row's full text fails.

    A: too few words. B: too low a ratio of distinct words. C: too high a ratio of A-Z code points. D: matches
    `symbol_pattern`. E: exact duplicate, by SHA-256, of a document with a smaller id.

    Null text is treated as empty, so it duplicates other empty texts. Null ids sort last. Rows tied on the
    smallest id, such as duplicate rows, all pass E. Other columns are ignored, and empty input returns no rows.
    """
    text = text_or_empty()
    n_capitals = F.octet_length(F.regexp_replace(text, "[^A-Z]+", ""))
    flagged = docs.select(
        "doc_id",
        "text",
        F.struct("doc_id", *passthrough_cols).alias("given"),
        (n_capitals * 100.0 > F.length(text) * float(max_capitals_pct)).alias(
            "is_shouted"
        ),
        text.rlike(symbol_pattern).alias("has_symbol"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    doc_stats = checkpoint_and_clean_shuffle(
        TermMatrix.build(
            flagged, "given", "is_shouted", "has_symbol", "digest"
        ).row_totals()
    )
    ordinal = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_ID))
    id_ranges = doc_stats.groupBy("digest").agg(
        F.min(ordinal).alias("first"), F.max(ordinal).alias("last")
    )
    with_first_id = Lookup(
        id_ranges.filter("first < last").drop("last"), "digest"
    ).join(doc_stats, "left")
    failures = {
        "A": F.col("n_words") < min_words,
        "B": 100 * F.col("n_distinct") < min_distinct_pct * F.col("n_words"),
        "C": F.col("is_shouted"),
        "D": F.col("has_symbol"),
        "E": F.coalesce(ordinal > F.col("first"), F.lit(False)),
    }
    return unnest_columns(with_first_id.withColumnRenamed("given", "row"), **failures)


def audit_filters(
    failures: DataFrame, filters: Sequence[str], labels: Sequence[str] = ()
) -> DataFrame:
    """Return one row of document counts, including zeros, per `part`, `filter_order` and 1-based `step`.

    `failures` must have a `part` column and the boolean columns named in `filters` and `labels`, where null means
    false. Duplicate rows are all counted, a null `part` is its own group, and empty input returns no rows. Counts:

    - `kept`: remaining after the step; `removed`: removed by the step;
    - `redundant`: failing the step's filter but already removed; `unique_fails`: failing only the step's filter;
    - `<label>_lost`: removed by the step and having the label;
    - `shapley`: removed by the filter, summed over all orderings. Divide by their number to get the Shapley value.

    Documents are pre-aggregated by failure bitmask, so enumerating the orderings adds no per-document cost.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"All orders can be listed for 1 to {MAX_FILTERS} filters.")
    filter_bits = {name: 2**i for i, name in enumerate(filters)}
    failure_mask = sum(
        F.when(F.col(name), bit).otherwise(0) for name, bit in filter_bits.items()
    )
    count_exprs = [
        F.count("*").alias("n"),
        *(F.count_if(label).alias(f"n_{label}") for label in labels),
    ]
    mask_counts = failures.groupBy("part", failure_mask.alias("failed")).agg(
        *count_exprs
    )

    def sum_if(condition: str, name: str, count_col: str = "n") -> Column:
        return F.sum(F.when(F.expr(condition), F.col(count_col)).otherwise(0)).alias(
            name
        )

    is_removed = "failed & (earlier | own) = own"
    step_counts = (
        mask_counts.select("*", F.inline(_enumerate_filter_steps(filter_bits)))
        .groupBy("part", "filter_order", "step", "own")
        .agg(
            sum_if("failed & (earlier | own) = 0", "kept"),
            sum_if(is_removed, "removed"),
            sum_if("failed & own > 0 AND failed & earlier > 0", "redundant"),
            sum_if("failed = own", "unique_fails"),
            *(sum_if(is_removed, f"{label}_lost", f"n_{label}") for label in labels),
        )
    )
    return step_counts.withColumn(
        "shapley", F.sum("removed").over(Window.partitionBy("part", "own"))
    ).drop("own")


def _enumerate_filter_steps(filter_bits: dict[str, int]) -> Column:
    """Return every step of every ordering, with its filter's bit (`own`) and the preceding filters' bitmask (`earlier`).

    `filter_order` joins the filter names with commas, or with no separator if all names are single characters.
    """
    separator = "" if all(len(name) == 1 for name in filter_bits) else ","
    steps = [
        {
            "filter_order": separator.join(order),
            "step": i + 1,
            "own": filter_bits[name],
            "earlier": sum(map(filter_bits.get, order[:i])),
        }
        for order in permutations(filter_bits)
        for i, name in enumerate(order)
    ]
    return F.from_json(
        F.lit(json.dumps(steps)),
        "array<struct<filter_order string, step int, own int, earlier int>>",
    )
