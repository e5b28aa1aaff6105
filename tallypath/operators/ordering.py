"""Ranking, running totals and ordered aggregation that avoid sending a whole table or group to one task."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallypath.operators.joins import Lookup
from tallypath.runtime.lineage import cut
from tallypath.runtime.sizing import get_shuffle_partitions

Order = Sequence[Column | str]

# monotonically_increasing_id() stores a row's position within its partition in this many low bits.
POSITION_BITS = 33
# Largest rank limit that Spark automatically pushes below the shuffle.
MAX_PUSHED_DOWN_LIMIT = 1_000
# The relative rank error of the quantile sketch is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# For `with_preceding_aggregate`: the aggregate function and a null-safe merge of two partial results.
_AGGREGATES = {
    "sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank`.

    The limit is applied within each partition first, so a skewed group is never fully sorted by a single task.
    """

    def take_top_k(candidates: DataFrame, *keys: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn("rank", rank).filter(f"rank <= {k}")

    if k > MAX_PUSHED_DOWN_LIMIT:
        df = take_top_k(
            df.withColumn("_task", F.spark_partition_id()), *group_cols, "_task"
        ).drop("_task")
    return take_top_k(df, *group_cols)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key_cols`, keeping the row with the greatest `recency_cols`."""
    return top_k_per_group(
        df, key_cols, [F.desc(name) for name in recency_cols], 1
    ).drop("rank")


def limit_by_group_quota(
    df: DataFrame, group: str, quotas: Sequence[int], order_by: Order, spread_by: str
) -> DataFrame:
    """Limit each `group`, numbered from 0, to exactly its quota of rows. The input is scanned twice.

    Each group is salted into buckets by a hash of `spread_by`. Its quota is split in proportion to bucket size, and
    each bucket keeps its first rows by `order_by`, so no task sorts a whole group.
    """
    salted = df.withColumn(
        "_lane",
        F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(df.sparkSession))),
    )
    window = Window.partitionBy(group)
    size = F.col("count")
    quota = F.lit(list(quotas))[F.col(group)]
    running_size = F.sum(size).over(window.orderBy("_lane"))
    group_size = F.sum(size).over(window)

    def prorate_quota(count: Column) -> Column:
        return F.call_function("div", count.cast("decimal(19)") * quota, group_size)

    bucket_quota = (
        prorate_quota(running_size) - prorate_quota(running_size - size)
    ).alias("_share")
    bucket_quotas = (
        salted.groupBy(group, "_lane").count().select(group, "_lane", bucket_quota)
    )
    row_number = F.row_number().over(
        Window.partitionBy(group, "_lane").orderBy(*order_by)
    )
    ranked = salted.join(F.broadcast(bucket_quotas), [group, "_lane"]).withColumn(
        "_place", row_number
    )
    return ranked.filter("_place <= _share").select(*df.columns)


def with_global_rank(
    df: DataFrame,
    order_by: Order,
    output_col: str = "rank",
    materialize: Callable[[DataFrame], DataFrame] = cut,
) -> DataFrame:
    """Add a 0-based global rank, computed from a range sort and per-partition offsets."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Materialize so that the partition counts and the rows use the same sampled range boundaries.
    indexed = materialize(sorted_df.withColumn("_id", F.monotonically_increasing_id()))
    indexed = indexed.withColumn("_slice", F.shiftright("_id", POSITION_BITS))
    position = F.col("_id").bitwiseAND(2**POSITION_BITS - 1)
    return indexed.join(
        _compute_carryover_totals(indexed, [], {output_col: F.lit(1)}), "_slice", "left"
    ).select(
        *df.columns,
        (position + F.coalesce(f"_before_{output_col}", F.lit(0))).alias(output_col),
    )


def top_n_condition(
    df: DataFrame, order_by: Sequence[str], n: int, row_count: int
) -> Column:
    """Build a predicate matching exactly the first `n` of `row_count` rows. The input is scanned more than once.

    `order_by` must name non-null numeric columns that together form a unique key. Approximate quantiles of the
    first column bound the cutoff, so only the few rows within those bounds are sorted.
    """
    if not 0 < n < row_count:
        return F.lit(n > 0)
    first_key = F.col(order_by[0]).cast("double")
    margin = 2 / QUANTILE_ACCURACY + 1 / row_count
    quantiles = [max(0.0, n / row_count - margin), min(1.0, n / row_count + margin)]
    low, high = df.agg(
        F.percentile_approx(first_key, quantiles, QUANTILE_ACCURACY)
    ).first()[0]
    candidates = with_global_rank(
        df.filter(first_key.between(low, high)).select(*order_by), order_by, "_rank"
    )
    (cutoff_row,) = candidates.filter(
        F.col("_rank") == n - 1 - df.filter(first_key < low).count()
    ).collect()
    return F.struct(*order_by) <= F.struct(
        *(F.lit(cutoff_row[name]).alias(name) for name in order_by)
    )


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, **totals: Column
) -> DataFrame:
    """Add running sums of `totals` within each group, ordered by `order_by` and including the current row.

    Rows are range-partitioned evenly, regardless of skew in the group sizes.
    """
    partitioned = cut(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = [
        (F.sum(value).over(window) + F.coalesce(f"_before_{name}", F.lit(0))).alias(
            name
        )
        for name, value in totals.items()
    ]
    carryover = _compute_carryover_totals(partitioned, group_cols, totals)
    return partitioned.join(carryover, [*group_cols, "_slice"], "left").select(
        *df.columns, *running_totals
    )


def collect_sorted_blocks(
    df: DataFrame, group: str, order_by: Sequence[str], size: int, output_col: str
) -> DataFrame:
    """Collect each group's sorted `order_by` tuples into arrays of up to `size`: `(group, block_no, output_col)`.

    Groups are counted first, so only those that span multiple blocks are range-sorted and ranked.
    """
    if size < 1:
        raise ValueError("A block must hold at least one entry.")
    entries = cut(df.select(group, *order_by, F.lit(0).alias("block_no")))
    large_groups = Lookup(
        entries.groupBy(group)
        .agg(F.count("*").alias("_rows"))
        .filter(f"_rows > {size}"),
        group,
    )
    if not large_groups.is_empty:
        ranked = with_global_rank(
            large_groups.join(entries, "left_semi"), [group, *order_by], "_rank"
        )
        with_offsets = Lookup(
            ranked.groupBy(group).agg(F.min("_rank").alias("_first")), group
        ).join(ranked)
        large_entries = with_offsets.withColumn(
            "block_no", F.expr(f"int((_rank - _first) div {size})")
        )
        entries = large_groups.join(entries, "left_anti").unionByName(
            large_entries.select(*entries.columns)
        )
    return entries.groupBy(group, "block_no").agg(
        F.sort_array(F.collect_list(F.struct(*order_by))).alias(output_col)
    )


def concat_in_order(
    df: DataFrame,
    group: str,
    order_by: Sequence[str],
    piece: Column,
    separator: str,
    output_col: str,
    **sums: Column,
) -> DataFrame:
    """Concatenate each group's `piece` strings in order into `output_col`, and sum the integer columns `sums`.

    The final aggregation only appends the partial strings from `concat_sorted_runs`. The result is still a single
    value, so use `collect_sorted_blocks` for lists that could exceed Spark's 2 GB limit.
    """
    merged = F.concat_ws(
        separator,
        F.sort_array(F.collect_list(F.struct("run_no", output_col)))[output_col],
    )
    runs = concat_sorted_runs(df, group, order_by, piece, separator, output_col, **sums)
    return runs.groupBy(group).agg(
        *(F.sum(name).alias(name) for name in sums), merged.alias(output_col)
    )


def concat_sorted_runs(
    df: DataFrame,
    group: str,
    order_by: Sequence[str],
    piece: Column,
    separator: str,
    output_col: str,
    **sums: Column,
) -> DataFrame:
    """Return the partial results of `concat_in_order` as `(group, run_no, output_col, *sums)`.

    Each run covers at most one Arrow batch, and `run_no` increases in sort order. Rows are shuffled once into
    evenly sized range partitions and concatenated batch by batch; a `groupBy` would shuffle them all again.
    """

    def concat_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = np.append(0, pc.run_end_encode(batch[group]).run_ends)
            string_lists = pa.ListArray.from_arrays(offsets, batch[output_col])
            concatenated = pc.binary_join(
                string_lists, pa.scalar(separator, batch[output_col].type)
            )
            totals = [
                np.add.reduceat(values.fill_null(0).to_numpy(), offsets[:-1])
                for values in batch.columns[3:]
            ]
            run_keys = batch.select([group, "run_no"]).take(offsets[:-1])
            yield pa.record_batch(
                [*run_keys.columns, concatenated, *totals], schema=batch.schema
            )

    sorted_df = df.repartitionByRange(group, *order_by).sortWithinPartitions(
        group, *order_by
    )
    sum_cols = (value.cast("bigint").alias(name) for name, value in sums.items())
    parts = sorted_df.select(
        group,
        F.monotonically_increasing_id().alias("run_no"),
        piece.alias(output_col),
        *sum_cols,
    )
    return parts.mapInArrow(concat_runs, parts.schema)


def with_preceding_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    agg_name: str,
    value_col: str,
    output_col: str,
    block_bits: Sequence[int] = (12, 20),
) -> DataFrame:
    """Add the `sum`, `min` or `max` of `value_col` over the preceding rows of each group; null for its first row.

    `position_col` must be an integer that is unique within a group. Its high bits split the group into a hierarchy
    of blocks, so every window is small and no sampling or checkpointing is needed.
    """
    agg_fn, merge_fn = _AGGREGATES[agg_name]

    def aggregate_preceding(*partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(position_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return agg_fn(value_col).over(window)

    if not block_bits:
        return df.withColumn(output_col, aggregate_preceding(*group_cols))
    block_col = f"_block{len(block_bits)}"
    carry_col = f"_before{len(block_bits)}"
    with_blocks = df.withColumn(block_col, F.shiftright(position_col, block_bits[0]))
    totals = with_blocks.groupBy(*group_cols, block_col).agg(
        agg_fn(value_col).alias(value_col)
    )
    carryover = with_preceding_aggregate(
        totals, group_cols, block_col, agg_name, value_col, carry_col, block_bits[1:]
    )
    return (
        with_blocks.withColumn(output_col, aggregate_preceding(*group_cols, block_col))
        .join(
            carryover.drop(value_col).filter(F.col(carry_col).isNotNull()),
            [*group_cols, block_col],
            "left",
        )
        .select(
            *df.columns, merge_fn(F.col(output_col), F.col(carry_col)).alias(output_col)
        )
    )


def _compute_carryover_totals(
    df: DataFrame, group_cols: Sequence[str], totals: dict[str, Column]
) -> DataFrame:
    """Compute each group's totals over the preceding range partitions (`_slice`).

    Only a partition's first group can continue from an earlier partition, so the result has at most one row per
    partition and is broadcast.
    """
    window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sum_cols = {f"_before_{name}": value for name, value in totals.items()}
    subtotals = df.groupBy(*group_cols, "_slice").agg(
        *(F.sum(value).alias(name) for name, value in sum_cols.items())
    )
    carryover = subtotals.withColumns(
        {name: F.sum(name).over(window) for name in sum_cols}
    )
    return F.broadcast(carryover.dropna(how="all", subset=list(sum_cols)))
