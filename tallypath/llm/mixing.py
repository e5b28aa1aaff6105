"""Mix data sources to target weights using only built-in Spark functions.

Each source gets a word budget. All its documents are repeated for as many full epochs as fit, and the
remaining budget is filled by weighted sampling without replacement: see Efraimidis and Spirakis, "Weighted
random sampling with a reservoir" (2006). A null source is treated as a regular source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypath.llm.columns import (
    text_or_empty,
    unnest_columns,
    word_count,
    nest_columns,
)
from tallypath.operators.joins import Lookup
from tallypath.operators.ordering import with_global_rank, with_running_totals
from tallypath.runtime.lineage import checkpoint_with_metrics

MIN_QUALITY = 1e-9


def letter_ratio() -> Column:
    """Return the fraction of characters in `text` that are letters or spaces, as a simple quality score."""
    other_chars = F.regexp_replace(text_or_empty(), r"[a-z \p{L}\p{M}]+", "")
    return 1 - F.try_divide(F.length(other_chars), F.length(text_or_empty()))


def with_sampling_keys(docs: DataFrame, quality: Column, seed: int = 0) -> DataFrame:
    """Add `size` (word count) and `sampling_key` (an exponential variate divided by `quality`).

    Smaller keys are sampled first. The variate is derived from a hash of the seed, id and text, so it is
    deterministic across runs. Documents with a null, NaN or non-positive quality are sampled last.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 12)
        + 0.5
    ) / 2**52
    weight = F.greatest(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY))
    return docs.withColumns(
        {"size": word_count(text_or_empty()), "sampling_key": -F.log(uniform) / weight}
    )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return `(source, weight)`, assigning `weight_cycle` round-robin to sources in code point order, nulls last."""
    ranked = with_global_rank(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight_index = (F.col("rank") % len(weight_cycle)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in weight_cycle])[weight_index].alias("weight"),
    )


class SourceMix:
    """Sampling plan that sets each source's word budget and selects the documents that fill it.

    `keyed_docs` must have the columns `source`, `size` and `sampling_key`, and is scanned more than once. The
    total budget is `share` times the total word count, allocated according to `weights (source, weight)`. Each
    source is capped at `max_epochs` times its size, and any excess budget is redistributed. Sources without a
    positive weight are excluded. Documents are never truncated, and empty input produces an empty mix.
    """

    def __init__(
        self,
        keyed_docs: DataFrame,
        weights: DataFrame,
        share: float = 1.0,
        max_epochs: int = 1,
    ):
        key_sizes = keyed_docs.select(_source_join_key(), "size", "sampling_key")
        source_sizes = key_sizes.groupBy("group").agg(
            F.sum("size").alias("source_size")
        )
        weights = (
            weights.filter(F.col("weight") > 0)
            .groupBy(_source_join_key())
            .agg(F.max("weight").alias("weight"))
        )
        targets = Lookup(
            _compute_source_targets(
                source_sizes.join(weights, "group", "left"), share, max_epochs
            ),
            "group",
        )

        # The running total uses equal-sized range partitions, so the largest source is sorted across many tasks.
        key_sizes = key_sizes.groupBy("group", "sampling_key").agg(
            F.sum("size").alias("size")
        )
        running_totals = with_running_totals(
            key_sizes, ["group"], ["sampling_key"], words=F.col("size")
        )
        sampled = targets.join(running_totals).filter(
            "words - size / 2 < target - epochs * source_size"
        )
        cutoff_keys = sampled.groupBy("group").agg(
            F.max("sampling_key").alias("last_key")
        )
        self._plan = Lookup(targets.rows.join(cutoff_keys, "group", "left"), "group")

    def with_copies(self, keyed_docs: DataFrame) -> DataFrame:
        """Add the source's `source_size` and `target`, and the document's `copies` and `taken` (words in the mix).

        Documents are not split, so a source can miss its target by up to half a document. Rows with the same
        id and text have the same sampling key and are sampled together.
        """
        docs_with_plan = self._plan.join(
            nest_columns(keyed_docs, group=_source_join_key()), "left"
        )
        is_sampled = F.col("row.sampling_key") <= F.col("last_key")
        copies = F.coalesce(
            F.col("epochs") + F.when(is_sampled, 1).otherwise(0), F.lit(0)
        )
        size_columns = {name: F.col(name) for name in ("source_size", "target")}
        return unnest_columns(
            docs_with_plan,
            **size_columns,
            copies=copies,
            taken=copies * F.col("row.size")
        )

    def repeated(self, keyed_docs: DataFrame) -> DataFrame:
        """Return the mixed dataset, with one row per document copy and a zero-based `epoch`."""
        docs_with_copies = self.with_copies(keyed_docs)
        return docs_with_copies.withColumn(
            "epoch", F.explode(F.expr("slice(sequence(0, copies), 1, copies)"))
        )


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("group")


def _compute_source_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target` (`level * weight`, capped at its limit) and number of full `epochs`.

    Uses water-filling: sources saturate in order of `limit / weight`. Assuming that only the sources before a
    given one are saturated gives a lower bound on the level, and the true level is the largest of these bounds.
    """
    sources, totals = checkpoint_with_metrics(
        sources, words="coalesce(sum(source_size), 0)", weight="double(sum(weight))"
    )
    limit = F.col("source_size") * max_epochs
    weight = F.col("weight")
    running_totals = with_running_totals(
        sources.filter(weight > 0),
        [],
        [limit / weight, "group"],
        full=limit,
        used=weight,
    )
    remaining_budget = share * totals["words"] - (F.col("full") - limit)
    level = running_totals.agg(
        F.max(
            F.try_divide(
                remaining_budget, F.lit(totals["weight"]) - (F.col("used") - weight)
            )
        )
    ).first()[0]
    target = F.least(limit, F.coalesce(weight, F.lit(0)) * (level or 0.0)).cast(
        "double"
    )
    epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0)).cast(
        "int"
    )
    return sources.select(
        "group", "source_size", target.alias("target"), epochs.alias("epochs")
    )
