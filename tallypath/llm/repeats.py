"""Exact substring deduplication with sharded suffix arrays.

A window is a string of `length` UTF-8 bytes within one text. If the same window starts earlier, in a document
with a smaller id or in the same document, all of its bytes are repeats. They are found in three steps:

1. Sharding. A window's anchor is the minimum hash of its n-grams (a minimizer), so equal windows have equal
   anchors. Text whose anchor occurs once cannot repeat and is filtered out. The rest is split into pieces and
   partitioned by the section where its anchor first occurs, so that each copy of a passage stays contiguous.
2. Each shard builds a suffix array and a longest common prefix (LCP) array, in which equal windows are adjacent.
3. Text with a frequent anchor is salted across many shards. Each shard emits its first occurrences as sorted
   runs, and the runs of different shards are merged by binary search, in a merge tree of fixed fan-in.

Hashes are used only for partitioning; window equality is always decided by comparing bytes.
"""

import math
from collections.abc import Iterator
from itertools import groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallypath.llm.batches import HASH_MULTIPLIER, arrow_schema, run_bounds
from tallypath.llm.columns import (
    document_key,
    bind_once,
    text_or_empty,
    unnest_columns,
    nest_columns,
)
from tallypath.llm.suffix_arrays import (
    WORD_BYTES,
    SortedRun,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
    read_uint64_words,
)
from tallypath.runtime.lineage import checkpoint_and_clean_shuffle
from tallypath.runtime.sizing import get_shuffle_partitions

MAX_ANCHOR_BYTES = 32
# Anchors are computed for this many windows at a time, which keeps the arrays in the CPU cache.
WINDOWS_PER_CHUNK = 2**14
BLOCKS_PER_TASK = 16
RESULTS_PER_BATCH = 64

DOCUMENT_KEYS = ["ordinal", "variant"]
ANCHOR_SCHEMA = "anchor bigint, section bigint, copies bigint"
PIECE_SCHEMA = "home bigint, lanes bigint, ordinal bigint, variant bigint, start bigint, text binary"
# Output of one merge tree `branch`: either repeat spans (`sizes` set) or a sorted run (window `offsets` into `text`).
SHARD_RESULT_SCHEMA = (
    "bucket bigint, branch bigint, ordinals array<bigint>, variants array<bigint>, starts array<bigint>,"
    " sizes array<bigint>, offsets array<int>, text binary"
)


class ShardingConfig(NamedTuple):
    """Size limits that bound per-task memory. They do not affect results."""

    block_bytes: int = 4 * 1024**2
    section_bytes: int = 2048
    input_bytes_per_shard: int = 512 * 1024
    copies_per_shard: int = 512
    fan_in: int = 4096


def remove_repeats(
    docs: DataFrame, length: int = 100, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return every row of `docs` with repeats removed from `text`, adding the columns `spans` and `kept_bytes`.

    `spans` lists the maximal removed byte ranges `(start, end)` of the original text, and `kept_bytes` holds
    exactly the remaining bytes. `text` also drops characters split by a span boundary; a null text stays null.
    Windows are matched against the original input and may overlap. Rows with the same id and text count as one
    document and get the same result. Documents that share an id are ordered by a hash of their text. Very long
    texts are searched in full, in overlapping blocks, and an empty input returns no rows.
    """
    if length < WORD_BYTES:
        raise ValueError(f"Windows must have at least {WORD_BYTES} bytes.")
    if sharding.fan_in < 2:
        raise ValueError("A merge must take at least two runs.")
    key = document_key()
    nested = nest_columns(docs, ordinal=key["ordinal"], variant=key["variant"])
    texts = nested.select(
        *DOCUMENT_KEYS, text_or_empty("row.text").cast("binary").alias("text")
    )
    spans = checkpoint_and_clean_shuffle(
        _merge_overlapping_spans(
            _find_repeat_spans(
                texts.filter(F.length("text") >= length), length, sharding
            )
        )
    )
    text = F.col("row.text").cast("string")
    has_no_spans = F.col("spans").isNull()
    return unnest_columns(
        nested.join(spans, DOCUMENT_KEYS, "left"),
        text=F.when(has_no_spans, text).otherwise(
            _text_outside_spans(text, whole_characters=True)
        ),
        spans=F.coalesce("spans", F.array()),
        kept_bytes=F.when(has_no_spans, text_or_empty("row.text"))
        .otherwise(_text_outside_spans(text))
        .cast("binary"),
    )


def _find_repeat_spans(
    texts: DataFrame, length: int, sharding: ShardingConfig
) -> DataFrame:
    """Return possibly overlapping spans `(ordinal, variant, start, size)` that cover exactly the repeated bytes."""
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 1
    pa_schema = arrow_schema(SHARD_RESULT_SCHEMA)
    num_branches = math.ceil(total_bytes / sharding.input_bytes_per_shard)
    salt = F.pmod(F.xxhash64("variant", "start"), "lanes")
    results = (
        _extract_candidate_pieces(texts, total_bytes, length, sharding)
        .withColumn(
            "shard", F.pmod(F.xxhash64("home", "lanes", salt), F.lit(num_branches))
        )
        .groupBy("shard")
        .applyInArrow(
            lambda pieces: pa.Table.from_pylist(
                list(_search_shard(pieces, length)), pa_schema
            ),
            SHARD_RESULT_SCHEMA,
        )
    )
    while (num_branches := math.ceil(num_branches / sharding.fan_in)) > 1:
        results = _merge_tree_level(num_branches, results, length)
    spans = _merge_tree_level(1, results, length).select(
        F.inline(F.arrays_zip("ordinals", "variants", "starts", "sizes"))
    )
    return spans.toDF(*DOCUMENT_KEYS, "start", "size")


def _merge_tree_level(num_branches: int, results: DataFrame, length: int) -> DataFrame:
    """Merge one tree level, returning the repeats so far and, except at the root, one run per bucket and branch."""
    pa_schema = arrow_schema(SHARD_RESULT_SCHEMA)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged_rows = _merge_shard_results(
            batches, length, passes_runs_on=num_branches > 1
        )
        while batch_rows := list(islice(merged_rows, RESULTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, pa_schema)

    rekeyed = results.withColumn("branch", F.col("branch") % num_branches)
    return (
        rekeyed.repartition("bucket", "branch")
        .sortWithinPartitions("bucket", "branch")
        .mapInArrow(merge_partition, SHARD_RESULT_SCHEMA)
    )


def _extract_candidate_pieces(
    texts: DataFrame, total_bytes: int, length: int, sharding: ShardingConfig
) -> DataFrame:
    """Return the pieces of text whose anchors occur more than once, as `PIECE_SCHEMA` rows.

    Texts are shuffled once, into blocks. Anchors are pre-aggregated per block, so even an anchor that occurs in
    every document produces only one row per block. The duplicated anchors are then cogrouped with their blocks.
    """
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    num_blocks = max(num_partitions, math.ceil(total_bytes / sharding.block_bytes))
    blocks = (
        texts.withColumn(
            "block",
            F.pmod(F.xxhash64("variant", F.spark_partition_id()), F.lit(num_blocks)),
        )
        .repartition(max(num_partitions, num_blocks // BLOCKS_PER_TASK), "block")
        .dropDuplicates(["block", *DOCUMENT_KEYS])
        .groupBy("block")
    )
    anchor_schema = arrow_schema(ANCHOR_SCHEMA)
    piece_schema = arrow_schema(PIECE_SCHEMA)
    by_anchor = Window.partitionBy("anchor")
    duplicate_anchors = (
        blocks.applyInArrow(
            lambda block: pa.table(
                _count_anchors(block, length, sharding), schema=anchor_schema
            ),
            ANCHOR_SCHEMA,
        )
        .select(
            F.shiftright("section", 32).alias("block"),
            "anchor",
            F.min("section").over(by_anchor).alias("home"),
            F.sum("copies").over(by_anchor).alias("copies"),
        )
        .filter("copies > 1")
    )
    return blocks.cogroup(duplicate_anchors.groupBy("block")).applyInArrow(
        lambda block, routes: pa.table(
            _build_pieces(block, routes, length, sharding), schema=piece_schema
        ),
        PIECE_SCHEMA,
    )


class _Texts(NamedTuple):
    """Rows sorted by document key, with their texts concatenated into one byte buffer."""

    rows: pa.Table
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Texts":
        rows = rows.sort_by([(name, "ascending") for name in DOCUMENT_KEYS])
        offsets = np.concatenate(
            [[0], np.cumsum(pc.binary_length(rows["text"]).to_numpy())]
        )
        return cls(
            rows, np.frombuffer(b"".join(rows["text"].to_pylist()), np.uint8), offsets
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def places(self, positions: np.ndarray) -> list[np.ndarray]:
        """Map each buffer position to its document key and its offset within that document."""
        row_indices = self.owners(positions)
        base_offsets = self.offsets[:-1] - (
            self.rows["start"].to_numpy() if "start" in self.rows.column_names else 0
        )
        return [
            *(self.rows[name].to_numpy()[row_indices] for name in DOCUMENT_KEYS),
            positions - base_offsets[row_indices],
        ]


def _compute_window_anchors(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and, for all windows but the first, whether it has a new anchor occurrence.

    Both the n-gram hashes and the sliding minimum are computed by doubling.
    """
    hashes = read_uint64_words(data)[: 1 - WORD_BYTES] * HASH_MULTIPLIER
    ngram_bytes = WORD_BYTES
    hashes ^= hashes >> 32
    while 2 * ngram_bytes <= min(MAX_ANCHOR_BYTES, length):
        hashes = (
            hashes[:-ngram_bytes] * (HASH_MULTIPLIER + ngram_bytes)
            + hashes[ngram_bytes:]
        )
        ngram_bytes = 2 * ngram_bytes
    min_hashes = hashes
    covered = 1
    num_ngrams = length - ngram_bytes + 1
    while covered < num_ngrams:
        step = min(covered, num_ngrams - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes.view(np.int64), (min_hashes[1:] != min_hashes[:-1]) | (
        min_hashes[1:] == hashes[num_ngrams:]
    )


def _find_anchor_ranges(
    texts: _Texts, length: int, section_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `(starts, ends, anchors)` for ranges of windows that share a document, section and anchor occurrence."""
    num_windows = len(texts.data) - length + 1
    window_limits = texts.offsets[1:] - length + 1
    is_start = np.zeros(num_windows + 1, bool)
    is_start[::section_bytes] = is_start[texts.offsets[:-1]] = is_start[
        window_limits
    ] = True
    anchors = []
    for chunk_start in range(0, num_windows, WINDOWS_PER_CHUNK):
        chunk_anchors, is_new = _compute_window_anchors(
            texts.data[chunk_start : chunk_start + WINDOWS_PER_CHUNK + length], length
        )
        is_start[chunk_start + 1 : chunk_start + len(chunk_anchors)] |= is_new
        chunk_anchors = chunk_anchors[:WINDOWS_PER_CHUNK]
        anchors.append(
            chunk_anchors[is_start[chunk_start : chunk_start + len(chunk_anchors)]]
        )
    bounds = np.flatnonzero(is_start)
    in_document = bounds[:-1] < window_limits[texts.owners(bounds[:-1])]
    return (
        bounds[:-1][in_document],
        bounds[1:][in_document],
        np.concatenate(anchors)[in_document],
    )


def _count_anchors(block: pa.Table, length: int, sharding: ShardingConfig) -> list:
    starts, _, anchors = _find_anchor_ranges(
        _Texts.of(block), length, sharding.section_bytes
    )
    unique_anchors, first_indices, counts = np.unique(
        anchors, return_index=True, return_counts=True
    )
    return [
        unique_anchors,
        block["block"][0].as_py() << 32
        | starts[first_indices] // sharding.section_bytes,
        counts,
    ]


def _build_pieces(
    block: pa.Table, routes: pa.Table, length: int, sharding: ShardingConfig
) -> list:
    """Merge adjacent anchor ranges with the same routing key (`home`, `lanes`) into pieces."""
    texts = _Texts.of(block)
    starts, ends, anchors = _find_anchor_ranges(texts, length, sharding.section_bytes)
    route_indices = (
        pc.index_in(anchors, routes["anchor"].combine_chunks()).fill_null(-1).to_numpy()
    )
    starts, ends, route_indices = (
        starts[route_indices >= 0],
        ends[route_indices >= 0],
        route_indices[route_indices >= 0],
    )
    home_sections = routes["home"].to_numpy()[route_indices]
    # Round up to a power of two so that most anchors of a passage get the same number of salts.
    shards_needed = np.ceil(
        routes["copies"].to_numpy()[route_indices] / sharding.copies_per_shard
    )
    num_salts = 1 << np.ceil(np.log2(shards_needed)).astype(np.int64)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (
        (starts[1:] != ends[:-1])
        | (home_sections[1:] != home_sections[:-1])
        | (num_salts[1:] != num_salts[:-1])
    )
    is_boundary[:-1] |= starts % sharding.section_bytes == 0
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    piece_texts = [
        texts.data[start : end + length - 1].tobytes()
        for start, end in zip(starts[is_first], ends[is_last])
    ]
    return [
        home_sections[is_first],
        num_salts[is_first],
        *texts.places(starts[is_first]),
        piece_texts,
    ]


def _search_shard(pieces: pa.Table, length: int) -> Iterator[dict]:
    """Yield one shard's repeat spans and sorted runs as `SHARD_RESULT_SCHEMA` rows."""
    texts = _Texts.of(pieces)
    rows, sizes = texts.rows, np.diff(texts.offsets)
    suffix_array = build_suffix_array(texts.data, length)
    group_ids = np.cumsum(build_lcp_array(texts.data, suffix_array, length) < length)
    row_indices = np.repeat(np.arange(len(rows), dtype=np.int32), sizes)[suffix_array]
    is_window = suffix_array <= (texts.offsets[1:] - length)[row_indices]
    suffix_array = suffix_array[is_window]
    row_indices = row_indices[is_window]
    bounds = run_bounds(group_ids[is_window])

    doc_bounds = run_bounds(rows["variant"].to_numpy())
    base_keys = (
        (np.repeat(doc_bounds[:-1], np.diff(doc_bounds)) << 32)
        + rows["start"].to_numpy()
        - texts.offsets[:-1]
    )
    order_keys = base_keys[row_indices] + suffix_array
    is_first = order_keys == np.repeat(
        np.minimum.reduceat(order_keys, bounds[:-1]), np.diff(bounds)
    )
    is_repeat = np.zeros(len(texts.data) + 1, bool)
    is_repeat[suffix_array[~is_first]] = True
    starts, ends = np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
    shard_id = rows["shard"][0].as_py()
    yield _make_result_row(
        shard_id, shard_id, texts.places(starts), sizes=ends - starts + length - 1
    )

    needs_merge = is_first & (rows["lanes"].to_numpy() > 1)[row_indices]
    if needs_merge.any():
        yield from _runs(
            shard_id, texts, suffix_array[needs_merge], row_indices[needs_merge], length
        )


def _runs(
    shard_id: int,
    texts: _Texts,
    positions: np.ndarray,
    row_indices: np.ndarray,
    length: int,
) -> Iterator[dict]:
    """Hash-partition the windows at `positions` into as many buckets as their anchor has shards, preserving order."""
    words = read_uint64_words(texts.data)
    window_hashes = np.zeros(len(positions), np.uint64)
    for offset in (*range(0, length - WORD_BYTES, WORD_BYTES), length - WORD_BYTES):
        window_hashes = (
            window_hashes ^ window_hashes >> 32 ^ words[positions + offset]
        ) * HASH_MULTIPLIER
    home_sections, num_salts = (
        texts.rows[name].to_numpy().view(np.uint64)[row_indices]
        for name in ("home", "lanes")
    )
    buckets = (
        home_sections * HASH_MULTIPLIER + num_salts + (window_hashes >> 32) % num_salts
    ).view(np.int64)
    bucket_order = np.argsort(buckets, kind="stable")
    buckets = buckets[bucket_order]
    positions = positions[bucket_order]
    locations = np.array(texts.places(positions))
    for start, end in pairwise(run_bounds(buckets)):
        payload = _extract_window_text(texts.data, positions[start:end], length)
        yield _make_result_row(
            buckets[start], shard_id, locations[:, start:end], **payload
        )


def _extract_window_text(data: np.ndarray, positions: np.ndarray, length: int) -> dict:
    """Return the `text` covered by the windows at `positions`, with overlaps stored once, and their `offsets` in it."""
    sorted_positions = np.sort(positions)
    sizes = np.minimum(
        np.diff(sorted_positions, append=sorted_positions[-1] + length), length
    )
    offsets = np.cumsum(sizes) - sizes
    text = data[
        np.repeat(sorted_positions - offsets, sizes) + np.arange(offsets[-1] + length)
    ]
    return {
        "offsets": offsets[np.searchsorted(sorted_positions, positions)].astype(
            np.int32
        ),
        "text": text.tobytes(),
    }


def _make_result_row(bucket: int, branch: int, locations, **payload) -> dict:
    return {
        "bucket": bucket,
        "branch": branch,
        **dict(zip(("ordinals", "variants", "starts"), locations)),
        **payload,
    }


def _merge_shard_results(
    batches: Iterator[pa.RecordBatch], length: int, passes_runs_on: bool
) -> Iterator[dict]:
    """Merge the sorted runs of each bucket and branch, yielding `SHARD_RESULT_SCHEMA` rows.

    Runs of similar size are merged as they arrive, so memory scales with distinct windows, not total occurrences.
    """

    def merge_last_two() -> Iterator[dict]:
        merged, duplicates = merge_runs(run_stack.pop(), run_stack.pop())
        run_stack.append(merged)
        if len(duplicates):
            yield _make_result_row(
                *key, duplicates.T.copy(), sizes=np.full(len(duplicates), length)
            )

    results = (
        row
        for batch in batches
        for row in zip(batch[0].to_numpy(), batch[1].to_numpy(), *batch.columns[2:])
    )
    for key, rows in groupby(results, key=lambda row: row[:2]):
        run_stack = []
        for _, _, *columns, sizes, offsets, text in rows:
            locations = [column.values.to_numpy() for column in columns]
            if sizes.is_valid:
                yield _make_result_row(*key, locations, sizes=sizes.values.to_numpy())
                continue
            data = text.as_py()
            windows = np.ndarray(
                len(data) - length + 1, f"S{length}", data, strides=(1,)
            )
            run_stack.append(
                SortedRun(
                    windows[offsets.values.to_numpy()], np.column_stack(locations)
                )
            )
            while len(run_stack) > 1 and len(run_stack[-2].windows) <= 2 * len(
                run_stack[-1].windows
            ):
                yield from merge_last_two()
        while len(run_stack) > 1:
            yield from merge_last_two()
        if run_stack and passes_runs_on:
            windows, locations = run_stack[0]
            offsets = length * np.arange(len(windows), dtype=np.int32)
            yield _make_result_row(
                *key, locations.T.copy(), offsets=offsets, text=windows.tobytes()
            )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per document."""
    doc_window = Window.partitionBy(*DOCUMENT_KEYS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(
            *DOCUMENT_KEYS, "start", (F.col("start") + F.col("size")).alias("end")
        )
        .withColumn("follows_gap", F.col("start") > prev_max_end)
        .withColumn("number", F.count_if("follows_gap").over(doc_window))
        .groupBy(*DOCUMENT_KEYS, "number")
        .agg(
            F.struct(
                F.min("start").cast("int").alias("start"),
                F.max("end").cast("int").alias("end"),
            ).alias("span")
        )
        .groupBy(*DOCUMENT_KEYS)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _text_outside_spans(text: Column, whole_characters: bool = False) -> Column:
    """Concatenate the parts of `text` outside the byte ranges in the `spans` column."""

    def remove_spans(data: Column) -> Column:
        def align_to_char_boundary(position: Column, step: int) -> Column:
            def is_char_start(offset: Column) -> Column:
                return ~F.substring(data, offset + 1, 1).between(
                    F.lit(b"\x80"), F.lit(b"\xbf")
                )

            nearest = F.get(
                F.filter(F.sequence(position, position + 3 * step), is_char_start), 0
            )
            return F.coalesce(nearest, position) if whole_characters else position

        starts = F.array_prepend(
            F.transform("spans.end", lambda end: align_to_char_boundary(end, 1)), 0
        )
        ends = F.array_append(
            F.transform("spans.start", lambda start: align_to_char_boundary(start, -1)),
            F.length(data),
        )
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(segments, "")

    return bind_once(text.cast("binary"), remove_spans)
