"""The iterative join-and-aggregate loop shared by all graph searches."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypath.runtime.lineage import (
    cut,
    checkpoint_and_count,
    checkpoint_with_metrics,
    checkpoint_and_clean_shuffle,
    checkpoint_with_metrics_and_clean_shuffle,
    checkpoint_lazily,
    materialize_bucketed,
    release,
    exclude_from_cleanup,
    clean_shuffle_files,
    sweeping,
)
from tallypath.runtime.sizing import (
    MAX_ROWS_PER_TASK,
    bind_to_session,
    create_loop_session,
    choose_partition_count,
)
from tallypath.sources.tables import create_local_table

MIN_HUB_EDGES = 256
LANES_PER_PARTITION = 2
# Up to this many searches at one vertex are handled by a single task, without salting.
MIN_CROWD = 256
# Steps per checkpoint. Steps after convergence are wasted, which costs more than a checkpoint once a
# network is large.
SMALL_NETWORK_STEPS = 6
LARGE_NETWORK_STEPS = 2
# A frontier is sparse if less than this fraction of the state is active. Its steps are cheap, so checkpoint less often.
THIN_SHARE, THIN_STEPS = 0.1, 4
# A state with more labels than this stays in its partitions, and only the candidate labels are shuffled.
MAX_MOVED_LABELS = 2_000_000
# Number of labels that count as one row when sizing partitions.
LABELS_PER_ROW = 8
# Width of the `fresh` bitmask that tracks which labels just improved. Any further labels share bits.
FRESH_BITS = 63
# Above this many edges, columnar scans save more than writing a table costs.
MAX_SMALL_EDGES = 500_000


class SearchState(NamedTuple):
    """A checkpointed search state. It is only valid until the search is advanced again."""

    state: DataFrame
    steps: int
    settled: bool
    reached: int


class Network:
    """Edges `(src, dst, cost columns...)` partitioned once and reused for any number of searches.

    - The edges are partitioned and sorted by source vertex (`tail`) and materialized. A step shuffles only labels,
      pre-aggregated to one row per vertex and task, never the edges.
    - A hub with more than half a partition of out-edges is salted: its edges are split with proxy vertices in other
      partitions, which it reaches at zero cost. There are fewer than two hubs per partition.
    - Every vertex has a zero-cost self-loop, so one join both retains and propagates its labels.
      A step is therefore a single stage, and several steps share one job and one checkpoint.
    - Only labels that just improved are propagated. A large state is not shuffled; only the candidate labels are.
    - With a sparse frontier, only changed rows pass between steps. They are merged into the state at the checkpoint.
    - The shuffle files of a step are deleted as soon as its result is checkpointed.
    - When many searches concentrate on one vertex, they are salted across replicas of its arcs to avoid skew.

    Parallel edges are deduplicated to the minimum of each cost. A null cost closes the edge to labels that use it.
    """

    def __init__(self, edges: DataFrame):
        self.spark = edges.sparkSession
        self.cost_columns = [
            name for name in edges.columns if name not in ("src", "dst")
        ]
        self._stand_in_mark = f"#{uuid.uuid4().hex}#"

        endpoints = edges.selectExpr("stack(2, src, 1, dst, 0) AS (vertex, leaving)")
        degrees, metrics = checkpoint_with_metrics_and_clean_shuffle(
            endpoints.groupBy("vertex").agg(F.sum("leaving").alias("count")),
            size="sum(count)",
            widest="max(count)",
        )
        self.size = metrics["size"] or 0
        max_out_degree = metrics["widest"] or 0
        self._partitions = choose_partition_count(self.spark, self.size)
        edges_per_salt = max(
            MIN_HUB_EDGES, self.size // (LANES_PER_PARTITION * self._partitions)
        )
        hubs = degrees.filter(f"count > {edges_per_salt}").selectExpr(
            "vertex", f"ceil(count / {edges_per_salt}) AS lanes"
        )
        self._hubs = F.broadcast(cut(hubs)) if max_out_degree > edges_per_salt else None

        self._loop_arcs = self._in_place(self._lay_out(edges, degrees))
        release(degrees)
        self._arcs = bind_to_session(self._loop_arcs, self.spark)
        self.vertices = self._arcs.filter("moves = 0").selectExpr("tail AS vertex")
        self.has_hubs = self._hubs is not None

    @property
    def edges(self) -> DataFrame:
        """The deduplicated edges as `(src, dst, from_hub, cost columns...)`."""
        unsalted_vertex = F.substring_index("tail", self._stand_in_mark, 1)
        arcs = self._with_lanes(
            self._arcs.filter("is_edge").withColumn("vertex", unsalted_vertex)
        )
        return arcs.selectExpr(
            "vertex AS src", "head AS dst", "lanes > 1 AS from_hub", *self.cost_columns
        )

    def follow(self, df: DataFrame) -> DataFrame:
        """Join each row of `df` to the outgoing edges of its `vertex`, adding `dst` and the cost columns."""
        return self._follow(self._arcs, df)

    def _follow(self, arcs: DataFrame, df: DataFrame) -> DataFrame:
        if self._hubs is None:
            sources, join_condition = df, "tail = vertex"
        else:
            sources = self._with_lanes(df).withColumn(
                "lane", F.expr("explode(sequence(0, lanes - 1))")
            )
            join_condition = f"tail = {self._lane_owner()}"
        joined = arcs.join(sources, F.expr(f"is_edge AND {join_condition}"))
        return joined.selectExpr(*df.columns, "head AS dst", *self.cost_columns)

    def seeds(self, starts: Mapping[str, str]) -> DataFrame:
        """Build seed rows that initialize each label to 0 at its start vertex in `starts`."""
        rows = [
            (vertex, *(0 if start == vertex else None for start in starts.values()))
            for vertex in sorted(set(starts.values()))
        ]
        return create_local_table(
            self.spark,
            rows,
            ", ".join(["vertex string", *(f"{label} bigint" for label in starts)]),
        )

    def search(
        self,
        seeds: DataFrame,
        labels: Mapping[str, str],
        keys: Sequence[str] = (),
        budget: int | None = None,
    ) -> DataFrame:
        """Run `searching` to convergence and return `(*keys, vertex, *labels)` for the vertices reached."""
        *_, final = self.searching(seeds, labels, keys, budget)
        return final.state.drop("active")

    def searching(
        self,
        seeds: DataFrame,
        labels: Mapping[str, str],
        keys: Sequence[str] = (),
        budget: int | None = None,
        steps_per_save: int | None = None,
        prune_frontier: Callable[[DataFrame], DataFrame] | None = None,
        count_hops: bool = False,
    ) -> Iterator[SearchState]:
        """Run frontier-based Bellman-Ford until no label improves, yielding the state at each checkpoint.

        `labels` maps each integer column of `seeds` to the cost column that it accumulates. Multiple labels
        are independent searches that share rows, and `keys` identify further independent searches. With a single
        label, candidates above `budget` are dropped. `seeds` may include an `active` column; seeds that are not
        in the graph are dropped. Once the state has more rows than there are edges, it is passed to
        `prune_frontier`, which may deactivate rows that need not be propagated. With `count_hops`, the `hops`
        column tracks the hop count for a single label, and ties go to the candidate with fewer hops.
        """
        label_bits = {
            label: f"{2 ** (index % FRESH_BITS)}L" for index, label in enumerate(labels)
        }
        candidate_exprs = {
            label: f"if(moves = 0 OR fresh & {label_bits[label]} != 0, {label} + {cost}, NULL)"
            for label, cost in labels.items()
        }
        min_candidate = f"least({', '.join(candidate_exprs.values())}, NULL)"
        is_valid = (
            f"{min_candidate} IS NOT NULL"
            if budget is None
            else f"({min_candidate} <= {budget} OR NOT is_edge)"
        )
        full_condition = F.expr(
            f"tail = vertex AND (moves = 0 OR (active AND {is_valid}))"
        )
        group_cols = [F.expr(name) for name in (*keys, "head")]
        # The low bit flags a new candidate. It loses a tie against the vertex's current label, so an odd
        # minimum is a strict improvement.
        min_aggs = [
            F.expr(f"min({value} * 2 + moves) AS {label}")
            for label, value in candidate_exprs.items()
        ]
        fresh_mask = " | ".join(
            f"if({label} & 1 = 1, {bit}, 0L)" for label, bit in label_bits.items()
        )
        decoded_labels = (f"shiftright({label}, 1) AS {label}" for label in labels)
        output_cols = (
            *keys,
            "head AS vertex",
            *decoded_labels,
            f"({fresh_mask}) != 0 AS active",
            f"{fresh_mask} AS fresh",
        )
        encoded_labels = {label: f"{label} * 2" for label in labels}
        if count_hops:
            (label,) = labels
            min_aggs = [
                F.expr(
                    f"min(struct({min_candidate} AS {label}, hops + int(is_edge) AS hops, moves)) AS best"
                )
            ]
            output_cols = (
                *keys,
                "head AS vertex",
                f"best.{label}",
                "best.hops",
                "best.moves = 1 AS active",
                "1L AS fresh",
            )
            encoded_labels = {"best": f"struct({label}, hops, 0 AS moves)"}
        output_cols = [F.expr(sql) for sql in output_cols]
        current_cols = [
            *keys,
            "vertex AS head",
            *(f"{value} AS {name}" for name, value in encoded_labels.items()),
        ]
        merge_aggs = [F.expr(f"min({name}) AS {name}") for name in encoded_labels]

        state = (
            seeds
            if "active" in seeds.columns
            else seeds.selectExpr("*", "true AS active")
        )
        state = senders = state.selectExpr("*", "-1L AS fresh")
        checkpoint = None
        steps = 0
        num_reached = 0
        num_active = 0
        num_rows = self.size
        converged = False
        search_count_sql = (
            f"approx_count_distinct(if(active, xxhash64({', '.join(keys)}), NULL))"
            if keys
            else "max(1)"
        )
        num_searches = state.selectExpr(search_count_sql).first()[0] if keys else 1
        while not converged:
            # When the state outgrows its partitions, repartition the edges once, with headroom for further growth.
            load = max(num_rows, num_reached * math.ceil(len(labels) / LABELS_PER_ROW))
            if (
                load > MAX_ROWS_PER_TASK * self._partitions
                or choose_partition_count(self.spark, load) > 2 * self._partitions
            ):
                self._partitions = choose_partition_count(self.spark, 2 * load)
                self._loop_arcs = exclude_from_cleanup(self._in_place(self._arcs))
            skip_state_shuffle = num_reached * len(labels) > MAX_MOVED_LABELS
            is_large = (
                skip_state_shuffle
                or num_rows > MAX_ROWS_PER_TASK
                or self.size > MAX_SMALL_EDGES
            )
            default_steps = LARGE_NETWORK_STEPS if is_large else SMALL_NETWORK_STEPS
            if is_sparse := is_large and num_active < THIN_SHARE * num_reached:
                skip_state_shuffle = False
                default_steps = THIN_STEPS
                senders = senders.filter("active")
            elif is_large and checkpoint is None and "active" in seeds.columns:
                # For a resumed search, one step partitions the state and shows whether its frontier is sparse.
                default_steps = 1
            condition = (
                F.expr(f"tail = vertex AND moves = 1 AND {is_valid}")
                if skip_state_shuffle
                else full_condition
            )
            to_release = [] if checkpoint is None else [checkpoint]
            last_step = (steps_per_save or default_steps) - 1
            for step in range(last_step + 1):
                if step:
                    state = senders = checkpoint_lazily(state)
                senders = senders.filter("active") if skip_state_shuffle else senders
                if (
                    num_searches > MIN_CROWD
                    and (skewed := self._crowded_vertices(senders, num_rows))
                    is not None
                ):
                    candidates = self._join_in_lanes(senders, skewed, keys, condition)
                    to_release.append(skewed)
                else:
                    candidates = self._loop_arcs.join(senders, condition)
                best = candidates.groupBy(*group_cols).agg(*min_aggs)
                if is_sparse and step < last_step:
                    best = _filter_improved_rows(
                        best, checkpoint.selectExpr(*current_cols), [*keys, "head"]
                    )
                elif is_sparse or skip_state_shuffle:
                    # Both sides are co-partitioned, so this aggregation needs no shuffle.
                    best = (
                        best.union(
                            (checkpoint if is_sparse else state).selectExpr(
                                *current_cols
                            )
                        )
                        .groupBy(*group_cols)
                        .agg(*merge_aggs)
                    )
                state = best.select(*output_cols)
                steps = steps + 1
            state = state.sortWithinPartitions(*keys, "vertex") if is_large else state
            state, metrics = checkpoint_with_metrics_and_clean_shuffle(
                state,
                size="count(*)",
                active="count_if(active)",
                searches=search_count_sql,
            )
            release(*to_release)
            checkpoint = state
            senders = state
            num_reached = metrics["size"]
            num_active = metrics["active"]
            converged = num_active == 0
            num_rows = max(self.size, num_reached)
            num_searches = metrics["searches"]
            snapshot = bind_to_session(state, self.spark)
            result = (
                self._real(snapshot)
                if converged
                else self._without_stand_ins(snapshot, keys, labels, count_hops)
            )
            yield SearchState(result.drop("fresh"), steps, converged, num_reached)
            if prune_frontier and not converged and num_rows > self.size:
                senders = prune_frontier(snapshot)

    def accumulate(
        self, loads: DataFrame, edge_filters: Mapping[str, str], depth: int
    ) -> DataFrame:
        """Add each vertex's loads to every vertex up to `depth` edges downstream, once per path.

        `edge_filters` maps each column of `loads` to a SQL condition on the cost columns that selects its edges.
        """
        load_aggs = [
            F.expr(f"sum(if({condition}, {name}, NULL)) AS {name}")
            for name, condition in edge_filters.items()
        ]
        levels = [
            bind_to_session(
                loads.select("vertex", *edge_filters), self._loop_arcs.sparkSession
            )
        ]
        raw_levels = []
        for step in range(1, depth + 1):
            level = (
                self._follow(self._loop_arcs, levels[-1])
                .groupBy(F.expr("dst AS vertex"))
                .agg(*load_aggs)
            )
            level = level.filter(f"coalesce({', '.join(edge_filters)}) IS NOT NULL")
            raw_levels.append(level)
            levels.append(
                checkpoint_lazily(level) if step % SMALL_NETWORK_STEPS else cut(level)
            )
        total_aggs = (F.expr(f"sum({name}) AS {name}") for name in edge_filters)
        totals = checkpoint_and_clean_shuffle(
            reduce(DataFrame.union, levels).groupBy("vertex").agg(*total_aggs)
        )
        clean_shuffle_files(*raw_levels[SMALL_NETWORK_STEPS - 1 :: SMALL_NETWORK_STEPS])
        release(*levels[SMALL_NETWORK_STEPS::SMALL_NETWORK_STEPS])
        return bind_to_session(totals, self.spark)

    def _crowded_vertices(self, state: DataFrame, num_rows: int) -> DataFrame | None:
        """Return the skewed vertices and their salt counts as `(vertex, lanes)`, or None if there are none.

        A vertex is skewed if many searches are about to emit over half a partition of candidates from it.
        There are fewer than two such vertices per partition, so they can be broadcast.
        """
        visits = state.groupBy("vertex").agg(
            F.expr("count(*) AS searches"), F.expr("count_if(active) AS offering")
        )
        hot_vertices, count = checkpoint_and_count(
            visits.filter(f"searches > {MIN_CROWD}")
        )
        if not count:
            release(hot_vertices)
            return None
        fan_outs = self._loop_arcs.groupBy(F.expr("tail AS vertex")).agg(
            F.expr("sum(moves) AS fan")
        )
        candidate_counts = fan_outs.join(hot_vertices, "vertex").selectExpr(
            "vertex", "searches + offering * fan AS offers"
        )
        loads, metrics = checkpoint_with_metrics(
            candidate_counts, total="sum(offers)", most="max(offers)"
        )
        rows_per_salt = max(
            MIN_CROWD,
            (num_rows + (metrics["total"] or 0))
            // (LANES_PER_PARTITION * self._partitions),
        )
        salt_counts = loads.selectExpr(
            "vertex", f"ceil(offers / {rows_per_salt}) AS lanes"
        ).filter("lanes > 1")
        skewed = cut(salt_counts) if (metrics["most"] or 0) > rows_per_salt else None
        release(hot_vertices, loads)
        return skewed

    def _join_in_lanes(
        self,
        state: DataFrame,
        skewed: DataFrame,
        keys: Sequence[str],
        condition: Column,
    ) -> DataFrame:
        """Join `state` to the arcs. Only the arcs of `skewed` vertices are replicated and shuffled, once per salt."""
        arcs = self._loop_arcs
        skewed = F.broadcast(skewed)
        replicas = arcs.join(skewed.toDF("tail", "lanes"), "tail")
        replicas = replicas.selectExpr(
            *arcs.columns, "explode(sequence(0, lanes - 1)) AS copy"
        )
        salt_expr = f"pmod(xxhash64({', '.join(keys)}), lanes) AS lane"
        salted_state = state.join(skewed, "vertex").selectExpr(
            *state.columns, salt_expr
        )
        salted_join = replicas.join(
            salted_state, condition & F.expr("copy = lane")
        ).drop("copy", "lane")
        return arcs.join(
            state.join(skewed, "vertex", "left_anti"), condition
        ).unionByName(salted_join)

    def _in_place(self, arcs: DataFrame) -> DataFrame:
        """Materialize the arcs partitioned by `tail`, in a private session where joins do not shuffle them.

        Parallel arcs land in the same partition, so one shuffle both deduplicates and partitions them.
        """
        loop_arcs = bind_to_session(
            arcs, create_loop_session(self.spark, self._partitions)
        )
        partitioned = loop_arcs.repartition(self._partitions, "tail")
        deduplicated = self._cheapest(partitioned, "tail", "head", "moves", "is_edge")
        if self.size <= MAX_SMALL_EDGES:
            return checkpoint_and_clean_shuffle(
                deduplicated.sortWithinPartitions("tail")
            )
        with sweeping(deduplicated.sparkSession):
            return materialize_bucketed(deduplicated, "tail", self._partitions)

    def _real(self, state: DataFrame) -> DataFrame:
        """Drop the proxy vertices that a converged state retained from steps in which it was not shuffled."""
        return (
            state
            if self._hubs is None
            else state.filter(~F.col("vertex").contains(self._stand_in_mark))
        )

    def _without_stand_ins(
        self,
        state: DataFrame,
        keys: Sequence[str],
        labels: Iterable[str],
        count_hops: bool,
    ) -> DataFrame:
        """Merge proxy vertices into their hub, which stays active until they have propagated its labels."""
        if self._hubs is None:
            return state
        unsalted_vertex = F.substring_index("vertex", self._stand_in_mark, 1).alias(
            "vertex"
        )
        min_aggs = [F.expr(f"min({label}) AS {label}") for label in labels]
        min_aggs += [
            F.expr(f"min(struct({label}, hops)).hops AS hops")
            for label in labels
            if count_hops
        ]
        return state.groupBy(*keys, unsalted_vertex).agg(
            *min_aggs, F.expr("max(active) AS active")
        )

    def _lay_out(self, edges: DataFrame, vertices: DataFrame) -> DataFrame:
        """Build arcs `(tail, head, moves, is_edge, costs...)`: edges, zero-cost self-loops and hub-to-proxy links."""
        costs = [f"bigint({name}) AS {name}" for name in self.cost_columns]
        zero_costs = ["0L"] * len(self.cost_columns)
        out_edges = edges.selectExpr("src AS vertex", "dst", *costs)
        non_hub_edges = (
            out_edges
            if self._hubs is None
            else out_edges.join(self._hubs, "vertex", "left_anti")
        )
        arcs = [
            non_hub_edges.selectExpr(
                "vertex AS tail",
                "dst AS head",
                "1 AS moves",
                "true AS is_edge",
                *self.cost_columns,
            ),
            vertices.selectExpr("vertex", "vertex", "0", "false", *zero_costs),
        ]
        if self._hubs is not None:
            # Only a hub can have so many parallel edges that they must be deduplicated before landing in one task.
            hub_edges = self._cheapest(
                out_edges.join(self._hubs, "vertex"), "vertex", "dst", "lanes"
            )
            hub_edges = hub_edges.selectExpr("*", "pmod(xxhash64(dst), lanes) AS lane")
            proxies = self._hubs.selectExpr(
                "vertex", "explode(sequence(1, lanes - 1)) AS lane"
            )
            arcs.append(
                hub_edges.selectExpr(
                    self._lane_owner(), "dst", "1", "true", *self.cost_columns
                )
            )
            arcs.append(
                proxies.selectExpr(
                    "vertex", self._lane_owner(), "1", "false", *zero_costs
                )
            )
        return reduce(DataFrame.union, arcs)

    def _cheapest(self, arcs: DataFrame, *keys: str) -> DataFrame:
        return arcs.groupBy(*keys).agg(
            *(F.min(name).alias(name) for name in self.cost_columns)
        )

    def _with_lanes(self, df: DataFrame) -> DataFrame:
        if self._hubs is None:
            return df.withColumn("lanes", F.lit(1))
        return df.join(self._hubs, "vertex", "left").fillna({"lanes": 1})

    def _lane_owner(self) -> str:
        return f"if(lane = 0, vertex, concat(vertex, '{self._stand_in_mark}', lane))"


def _filter_improved_rows(
    best: DataFrame, current: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `best` that improve on `current` in any column, keeping the minimum of each column."""
    value_cols = current.columns[len(join_keys) :]
    joined = best.join(
        current.toDF(*join_keys, *(f"{name}_held" for name in value_cols)),
        list(join_keys),
        "left",
    )
    merged = joined.withColumns(
        {name: F.expr(f"least({name}, {name}_held)") for name in value_cols}
    )
    return merged.filter(
        " OR ".join(f"{name} IS DISTINCT FROM {name}_held" for name in value_cols)
    ).select(*current.columns)
