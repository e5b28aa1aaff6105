"""A ranked, run-length encoded population that stores each run of equal-length tours as one row.

Selection fills a population with copies of its best tours. Several of these often have the same length, such as a route
and its reverse, so their copies interleave in rank order. Each run is encoded as in `tour_stretches`: it is sorted,
shuffled and checkpointed as one row, and crossover runs once per distinct parent pair. Every child still has its own ID
and mutation draw, so the resulting tours match those of `breeding.next_generation`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypath.functions import tour_arrays, tour_stretches
from tallypath.operators.routes import breeding
from tallypath.operators.routes.cities import CityMap
from tallypath.operators.routes.scoring import TOUR_RANK_ORDER, with_tour_length
from tallypath.runtime.lineage import (
    checkpoint_and_count,
    checkpoint_with_metrics_and_clean_shuffle,
    release,
)
from tallypath.runtime.sizing import (
    bind_to_session,
    create_loop_session,
    choose_partition_count,
)

# Parent runs with at least MIN_DEALT_PAIRS pairs are redistributed across tasks.
# Runs with more than PAIRS_PER_PIECE pairs are stored in chunks of that size.
MIN_DEALT_PAIRS, PAIRS_PER_PIECE = 64, 4_096
# Number of tour copies that count as one row of work when sizing partitions.
COPIES_PER_ROW = 16
# Parents occupy only the first range partitions. Above this row count, use three per core to keep all cores busy.
LARGE_ROW_COUNT = 1_000_000

_RUN_COLUMNS = ("itinerary", "picks", "copies", "length_micro")
_RUN_SCHEMA = (
    "itinerary string, picks array<smallint>, copies bigint, length_micro bigint"
)
_EMPTY_PICKS_EXPR = "CAST(array() AS array<smallint>)"


class Runs:
    """A single generation, range-partitioned and sorted by tour length, then checkpointed.

    `size` is the number of tours and `best` is the shortest one, or None if there are none. Only the top `n_ranked`
    tours are ranked. This covers all tours unless `breed` was called with `steady`, which skips those to be replaced.
    """

    def __init__(
        self,
        scored_df: DataFrame,
        cities: CityMap,
        number: int,
        size: int,
        estimated_rows: int,
    ):
        self.cities = cities
        self.number = number
        self.size = size
        self._width = len(cities.alphabet)
        num_partitions = choose_partition_count(
            scored_df.sparkSession, estimated_rows
        ) * (3 if estimated_rows > LARGE_ROW_COUNT else 1)
        sorted_df = scored_df.repartitionByRange(
            num_partitions, *TOUR_RANK_ORDER
        ).sortWithinPartitions(*TOUR_RANK_ORDER)
        first_tour_sql = f"struct(part, length_micro, {_itinerary_at_sql('0', self._width)} AS itinerary)"
        self._saved, metrics = checkpoint_with_metrics_and_clean_shuffle(
            _merge_and_rank_runs(sorted_df, self._width, number).withColumn(
                "part", F.spark_partition_id()
            ),
            runs="count(*)",
            lasts="collect_set(if(is_last, struct(part, place + copies AS size, length_micro), NULL))",
            firsts=f"collect_set(if(place = 0, {first_tour_sql}, NULL))",
        )
        self.best = min(metrics["firsts"], default=None)
        self._rows = metrics["runs"]
        self._lasts = sorted(metrics["lasts"])
        partition_sizes = {last.part: last.size for last in metrics["lasts"]}
        *self._starts, self.n_ranked = np.cumsum(
            [
                0,
                *(
                    partition_sizes.get(partition_id, 0)
                    for partition_id in range(num_partitions)
                ),
            ]
        ).tolist()
        rank_sql = f"place + array({', '.join(f'{start}L' for start in self._starts)})[part] AS rank"
        self._runs = self._saved.selectExpr("generation", *_RUN_COLUMNS, rank_sql)

    @classmethod
    def of(cls, tours: DataFrame, cities: CityMap) -> "Runs":
        """Score and rank the valid `tours (tour_id, itinerary)` as generation 0."""
        scored_df, size = checkpoint_and_count(
            with_tour_length(tours.select("tour_id", "itinerary"), cities)
        )
        session = create_loop_session(
            tours.sparkSession, choose_partition_count(tours.sparkSession, size)
        )
        # Children are cached only briefly, so compression costs more than it saves.
        session.conf.set("spark.sql.inMemoryColumnarStorage.compressed", "false")
        singleton_runs = bind_to_session(scored_df, session).selectExpr(
            "*", f"{_EMPTY_PICKS_EXPR} AS picks", "1L AS copies"
        )
        initial_generation = cls(singleton_runs, cities, 0, size, size)
        release(scored_df)
        return initial_generation

    @property
    def ranked(self) -> DataFrame:
        """Ranked tours as `(itinerary, length_micro, copies, rank)`. Copies take consecutive ranks from `rank`."""
        return self._runs.selectExpr(
            "*", "posexplode_outer(picks) AS (turn, pick)"
        ).selectExpr(
            f"{_itinerary_at_sql('turn', self._width)} AS itinerary",
            "length_micro",
            "if(size(picks) = 0, copies, 1L) AS copies",
            "rank + coalesce(turn, 0) AS rank",
        )

    def breed(
        self, rate_pct: int, seed: int, parents: int | None = None, steady: bool = False
    ) -> "Runs":
        """Return the next generation and release this one.

        Set `steady` only if the next generation will use the same number of `parents`. Children that can then be
        neither parents nor survivors are still scored and counted in its size, but are excluded from the sort.
        """
        parents = breeding.get_parent_count(self.size, parents)
        num_survivors = self.size - parents
        if max(parents, num_survivors) > self.n_ranked:
            raise ValueError(
                "The number of parents cannot change after a steady generation."
            )
        children = breeding.greedy_crossover(
            self._pairs(parents), self.cities, "generation", pair_ids="pair_ids"
        )
        children = breeding.swap_mutation(
            children, "child_id", rate_pct, seed, "generation"
        )
        length_cutoff = (
            self._bar(num_survivors) if steady and parents <= num_survivors else None
        )
        children = _score_and_encode_runs(children, self.cities, length_cutoff)
        # Range partitioning reads its input twice, first to sample it. Cache the children to avoid recomputing them.
        children.persist()
        try:
            next_population = breeding.replace_worst(
                self._clipped(num_survivors), children, num_survivors, *_RUN_COLUMNS[1:]
            )
            estimated_rows = min(self.size, self._rows + parents * rate_pct // 100)
            next_generation = Runs(
                next_population, self.cities, self.number + 1, self.size, estimated_rows
            )
        finally:
            children.unpersist()
        self.release()
        return next_generation

    def release(self) -> None:
        release(self._saved)

    def _clipped(self, end: int) -> DataFrame:
        """Truncate each run to the copies ranked before `end`."""
        copies_sql = f"greatest(0, least(copies, {end} - rank))"
        picks_sql = (
            f"if(rank + copies > {end}, slice(picks, 1, int({copies_sql})), picks)"
        )
        return self._runs.selectExpr(
            "* EXCEPT (picks, copies)",
            f"{picks_sql} AS picks",
            f"{copies_sql} AS copies",
        )

    def _pairs(self, parents: int) -> DataFrame:
        """Return `(generation, p1, p2, pair_ids)`: two parent itineraries and the IDs of the pairs they form."""
        selected = breeding.select_parents(self._clipped(parents), parents)
        # A partition that starts at an odd rank splits a parent pair across two partitions.
        split_pair_ids = f"array({', '.join(f'{start // 2 if start % 2 else -1}L' for start in self._starts)})"
        needs_shuffle = f"pairs >= {MIN_DEALT_PAIRS} OR size(picks) > 0 OR array_contains({split_pair_ids}, rank div 2)"
        at_boundary = f"array_contains({split_pair_ids}, rank div 2) OR array_contains({split_pair_ids}, (rank + copies - 1) div 2)"
        shuffle_candidates = selected.filter(
            f"copies >= {2 * MIN_DEALT_PAIRS} OR size(picks) > 0 OR {at_boundary}"
        )
        num_partitions = choose_partition_count(
            selected.sparkSession,
            min(parents, self.n_ranked - self._rows) // COPIES_PER_ROW,
        )
        keys = ("generation", "pairs")
        local_pairs = breeding.pair_adjacent_parents(
            _pair_parent_runs(selected, self._width).filter(f"NOT ({needs_shuffle})"),
            *keys,
        )
        shuffled_pairs = breeding.pair_parents(
            _pair_parent_runs(shuffle_candidates, self._width).filter(needs_shuffle),
            *keys,
            "picks",
            partitions=num_partitions,
        )
        local_with_ids = local_pairs.selectExpr(
            "generation",
            "p1",
            "p2",
            "sequence(pair_id, pair_id + pairs - 1) AS pair_ids",
        )
        return local_with_ids.union(
            _explode_distinct_pairs(shuffled_pairs, self._width)
        )

    def _bar(self, num_survivors: int) -> int | None:
        """Return an upper bound on survivor length. Children at or above it rank after every survivor."""
        upper_bounds = (
            last.length_micro
            for last in self._lasts
            if self._starts[last.part] + last.size >= num_survivors
        )
        return next(upper_bounds, None)


def _itinerary_at_sql(index_sql: str, width: int) -> str:
    """Return a SQL expression for the itinerary at a zero-based index within a run."""
    return f"if(size(picks) = 0, itinerary, substr(itinerary, int(get(picks, int({index_sql}))) * {width} + 1, {width}))"


def _pair_parent_runs(runs: DataFrame, width: int) -> DataFrame:
    """Expand runs into parent rows in rank order. Every two rows represent `pairs` consecutive pairs from `picks`.

    Tours are paired within their run, except that the first and last may be paired with a tour in the adjacent run.
    """
    pair_count_sql = "((rank + copies) div 2 - (rank + 1) div 2)"
    inner_pairs_sql = f"{pair_count_sql}, itinerary, slice(picks, int(rank % 2) + 1, int(2 * {pair_count_sql}))"
    parent_row_exprs = [
        f"rank, rank % 2, {_itinerary_at_sql('0', width)}, {_EMPTY_PICKS_EXPR}",
        f"rank + rank % 2, {inner_pairs_sql}",
        f"rank + rank % 2 + 1, {inner_pairs_sql}",
        f"rank + copies - 1, (rank + copies) % 2, {_itinerary_at_sql('copies - 1', width)}, {_EMPTY_PICKS_EXPR}",
    ]
    stacked = runs.selectExpr(
        "generation",
        f"stack(4, {', '.join(parent_row_exprs)}) AS (rank, pairs, itinerary, picks)",
    )
    return stacked.filter("pairs > 0").selectExpr("*", "rank AS tour_id")


def _explode_distinct_pairs(pairs: DataFrame, width: int) -> DataFrame:
    """Explode `pairs` into one row per distinct parent combination in each batch, with the matching pair IDs."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tour_stretches.split_batches(batches, "pairs"):
            counts, (p1, p2) = batch["pairs"].to_numpy(), (
                tour_stretches.flatten_itineraries(batch[p], width)
                for p in ("p1", "p2")
            )
            parent_indices = tour_stretches.decode_tour_runs(
                batch["p1"], batch["picks"], 2 * counts, width
            )
            encoded_pairs = pa.array(
                parent_indices[::2] * len(p2) + parent_indices[1::2]
            ).dictionary_encode()
            codes, (
                p1_indices,
                p2_indices,
            ) = encoded_pairs.indices.to_numpy(), np.divmod(
                encoded_pairs.dictionary.to_numpy(), len(p2)
            )
            pair_ids = np.repeat(
                batch["pair_id"].to_numpy() - counts.cumsum() + counts, counts
            ) + np.arange(len(codes))
            pair_ids = pa.ListArray.from_arrays(
                np.append(0, np.bincount(codes).cumsum()),
                pair_ids[codes.argsort(kind="stable")],
            )
            columns = [
                pa.repeat(batch["generation"][0], len(pair_ids)),
                p1.take(p1_indices),
                p2.take(p2_indices),
                pair_ids,
            ]
            yield pa.record_batch(columns, names=["generation", "p1", "p2", "pair_ids"])

    projected = pairs.selectExpr("generation", "pair_id", "pairs", "picks", "p1", "p2")
    return projected.mapInArrow(
        explode_batches,
        "generation bigint, p1 string, p2 string, pair_ids array<bigint>",
    )


def _score_and_encode_runs(
    children: DataFrame, cities: CityMap, length_cutoff: int | None
) -> DataFrame:
    """Score the children and encode those shorter than `length_cutoff` (all, if it is None) as runs.

    Children can share a run only if no other tour can rank between them. This holds for equal-length children
    within a range of consecutive IDs.
    """
    max_run_size = 2 * PAIRS_PER_PIECE

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tour_stretches.coalesce_batches(batches):
            ids = batch["child_id"].to_numpy()
            encoded = batch["itinerary"].dictionary_encode()
            order = ids.argsort(kind="stable")
            ids = ids[order]
            codes = encoded.indices.to_numpy()[order]
            id_groups = np.cumsum(np.diff(ids, prepend=0) != 1)
            lengths = tour_arrays.lengths(
                cities.encode(encoded.dictionary), cities.matrix
            )[codes]
            selected = (
                np.arange(len(ids))
                if length_cutoff is None
                else np.flatnonzero(lengths < length_cutoff)
            )
            if len(selected):
                selected = selected[
                    np.lexsort((lengths[selected], id_groups[selected]))
                ]
                is_run_start = (np.diff(lengths[selected], prepend=-1) != 0) | (
                    np.diff(id_groups[selected], prepend=-1) != 0
                )
                starts, columns = tour_stretches.encode_tour_runs(
                    encoded.dictionary, codes[selected], is_run_start, max_run_size
                )
                yield pa.record_batch(
                    [*columns, lengths[selected[starts]], ids[selected[starts]]],
                    names=[*_RUN_COLUMNS, "child_id"],
                )

    return children.select("child_id", "itinerary").mapInArrow(
        encode_batches, f"{_RUN_SCHEMA}, child_id bigint"
    )


def _merge_and_rank_runs(
    sorted_df: DataFrame, width: int, generation: int
) -> DataFrame:
    """Merge adjacent equal-length runs in each sorted partition, add each run's tour offset, and flag the last run.

    Emitting `generation` as a column rather than a literal lets all generations reuse Spark's generated code.
    """
    max_run_size = 2 * PAIRS_PER_PIECE

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = tour_stretches.split_batches(batches, "copies")
        offset, batch = 0, next(batches, None)
        while batch is not None:
            next_batch = next(batches, None)
            copies = batch["copies"].to_numpy()
            encoded = tour_stretches.flatten_itineraries(
                batch["itinerary"], width
            ).dictionary_encode()
            codes = encoded.indices.to_numpy()[
                tour_stretches.decode_tour_runs(
                    batch["itinerary"], batch["picks"], copies, width
                )
            ]
            lengths = np.repeat(batch["length_micro"].to_numpy(), copies)
            starts, columns = tour_stretches.encode_tour_runs(
                encoded.dictionary,
                codes,
                np.diff(lengths, prepend=-1) != 0,
                max_run_size,
            )
            is_last = (starts == starts[-1]) & (next_batch is None)
            columns += [
                lengths[starts],
                np.full(len(starts), generation),
                offset + starts,
                is_last,
            ]
            yield pa.record_batch(
                columns, names=[*_RUN_COLUMNS, "generation", "place", "is_last"]
            )
            offset, batch = offset + len(codes), next_batch

    schema = f"{_RUN_SCHEMA}, generation bigint, place bigint, is_last boolean"
    return sorted_df.selectExpr(*_RUN_COLUMNS).mapInArrow(rank_partition, schema)
