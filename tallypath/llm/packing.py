"""Pack documents into training sequences of several allowed lengths using best-fit decreasing bin packing.

Tokens are words delimited by ASCII whitespace. A document is split only if it exceeds the maximum sequence length.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypath.llm.batches import arrow_schema
from tallypath.llm.columns import text_or_empty, word_count
from tallypath.operators.joins import salted_join
from tallypath.runtime.lineage import materialize, materialize_with_metrics, release

# Training cost for each allowed sequence length: fixed overhead, a per-token term and a quadratic attention term.
DEFAULT_COSTS = {
    length: 128 + length + length**2 / 32_768
    for length in (512, 1024, 2048, 4096, 8192)
}
COPIES_PER_ROW = 2**16

PLACEMENT_SCHEMA = "item string, copy bigint, n_tokens int, sequence_id bigint, offset int, capacity int"


def split_documents(docs: DataFrame, max_tokens: int) -> DataFrame:
    """Split each text into chunks of at most `max_tokens` tokens, returning `(doc_id, piece, text, n_tokens)`.

    Concatenating the chunks reproduces the text exactly. Texts that are null or have no tokens produce no rows.
    """
    chunks = F.regexp_extract_all(
        text_or_empty(), F.lit(rf"\G\s*+(?:\S++\s*+){{1,{max_tokens}}}+"), 0
    )
    exploded = docs.select("doc_id", F.posexplode(chunks).alias("piece", "text"))
    return exploded.withColumn("n_tokens", word_count("text").cast("int"))


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    shard_items: int = 20_000,
) -> DataFrame:
    """Pack documents into sequences, returning `(sequence_id, capacity, offset, doc_id, copy, piece, n_tokens, text)`.

    Every token of every row is placed exactly once, so duplicate rows are packed with successive `copy` numbers.
    Rows without tokens are dropped, null ids are preserved, and other columns are ignored. Texts over the
    maximum length are split into several chunks, and empty input returns no rows.
    """
    chunks = split_documents(docs, max(costs))
    item_key = F.md5(F.concat_ws(":", text_or_empty("doc_id"), "piece", "text"))
    chunks = chunks.withColumn("item", item_key)
    placements = pack_items(chunks.select("item", "n_tokens"), costs, shard_items)
    return salted_join(
        placements, chunks.drop("n_tokens").dropDuplicates(["item"]), ["item"]
    ).select(
        "sequence_id",
        "capacity",
        "offset",
        "doc_id",
        "copy",
        "piece",
        "n_tokens",
        "text",
    )


def pack_items(
    items: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    shard_items: int = 20_000,
) -> DataFrame:
    """Pack `(item, n_tokens)` rows into sequences, returning rows with `PLACEMENT_SCHEMA`.

    Token counts may come from any tokenizer, and `costs` maps sequence lengths to costs. Items are hash-partitioned
    into shards of about `shard_items` that are packed independently. Each shard gets a similar size distribution,
    and copies of an item are spread across shards. Items with a null or non-positive size are dropped.
    Raises `ValueError` if an item exceeds the maximum length.
    """
    item_counts, metrics = materialize_with_metrics(
        items.filter("n_tokens > 0").groupBy("item", "n_tokens").count(),
        size="sum(count)",
        longest="max(n_tokens)",
    )
    if (metrics["longest"] or 0) > max(costs):
        raise ValueError(
            f"An item of {metrics['longest']} tokens fits no permitted length."
        )
    num_shards = math.ceil((metrics["size"] or 1) / shard_items)
    output_schema = arrow_schema(PLACEMENT_SCHEMA)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("n_tokens", "descending"), ("copy", "ascending"), ("item", "ascending")]
        )
        bin_ids, offsets, capacities = best_fit_decreasing(
            shard["n_tokens"].to_pylist(), costs
        )
        base_sequence_id = shard["shard"][0].as_py() << 32
        placement_columns = [
            [base_sequence_id + bin_id for bin_id in bin_ids],
            offsets,
            [capacities[bin_id] for bin_id in bin_ids],
        ]
        return pa.table(
            [shard["item"], shard["copy"], shard["n_tokens"], *placement_columns],
            schema=output_schema,
        )

    placements = materialize(
        item_counts.selectExpr(
            "*", f"explode(sequence(0L, count - 1, {COPIES_PER_ROW}L)) AS first"
        )
        .repartition("item", "first")
        .selectExpr(
            "item",
            "n_tokens",
            f"explode(sequence(first, least(first + {COPIES_PER_ROW}, count) - 1)) AS copy",
        )
        .withColumn("shard", F.pmod(F.xxhash64("item", "copy"), F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(pack_shard, PLACEMENT_SCHEMA)
    )
    release(item_counts)
    return placements


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return each item's bin id and offset, and each bin's capacity. `sizes` must be sorted in descending order.

    Each item goes into the open bin, of any length, that leaves the least free space. If none fits, a new bin is
    opened at the length with the lowest cost per usable token, given the tokens still to be packed. Finally, each
    bin is resized to the cheapest length that holds its contents. Ties go to the shorter length.
    """
    bin_ids, offsets, bin_loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            _, free_space = min(
                (cost / min(length, remaining_tokens), length)
                for length, cost in costs.items()
                if length >= size
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    capacities = [
        min((cost, length) for length, cost in costs.items() if length >= load)[1]
        for load in bin_loads
    ]
    return bin_ids, offsets, capacities
