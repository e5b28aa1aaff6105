"""Shortest distances in high-diameter graphs, where one shuffle per edge of a path would be too expensive.

The graph is partitioned into regions that each fit in a task. In one superstep, every region that has received a
shorter candidate distance relaxes its edges to a fixed point and sends candidates across its boundary. The number of
supersteps therefore depends on the boundaries a shortest path crosses, not its edges, and only boundary vertices are
shuffled. Regions overlap by a thin halo, so that a path running along a boundary does not cross it repeatedly.
Several searches, each with its own cost column, share the same supersteps.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypath.functions.edge_arrays import UNREACHED, EdgeArrays
from tallypath.operators.graph.cycles import NegativeCycleError, find_cycle_vertices
from tallypath.operators.graph.network import Network, SearchState
from tallypath.operators.graph.regions import compute_locality_order
from tallypath.operators.joins import Lookup
from tallypath.runtime.lineage import (
    cut,
    checkpoint_with_metrics,
    materialize_bucketed,
    release,
)
from tallypath.runtime.sizing import (
    bind_to_session,
    create_loop_session,
    choose_partition_count,
)
from tallypath.sources.tables import create_local_table

DISTANCE_LABELS = {"distance": "weight"}
# A hop-by-hop search switches to regions after this many steps, which is roughly the cost of building them.
MAX_PLAIN_STEPS = 36
# From this step on, it switches immediately if it expands as slowly as on a road network.
MIN_PLAIN_STEPS = 12
# A task holds its region's distances for all searches, so regions shrink when there are more searches than this.
SEARCHES_PER_REGION = 8
# Approximate cap on the edges per region, because a Python worker loads a whole region into memory.
MAX_REGION_EDGES = 500_000
# Number of edges that one row represents when regions are balanced by range partitioning.
EDGES_PER_ROW = 4
# The halo width in hops, and the exclusive upper bound on the degree of a halo vertex.
MARGIN_WIDTH, MARGIN_DEGREE = 5, 12
# A region's nodes are its own vertices plus the vertices of other regions that its edges point to.
REGION_SCHEMA = "region int, names array<string>, homes array<int>, starts array<bigint>, heads array<bigint>"
# An active entry is a candidate distance for the region. Once accepted it has a `node` ID, which others use as `via`.
ENTRY_SCHEMA = "region int, search int, vertex string, distance bigint, active boolean, node bigint, via bigint"


class RegionalGraph:
    """The edges of `network` and all their cost columns, materialized by region for reuse across searches.

    Regions are ranges of `vertex_order (vertex, place)` with equal edge counts; the order defaults to
    `compute_locality_order`. A hub's edges are stored in the regions of their destinations, and the hub sends its
    distance once to each region.
    """

    def __init__(
        self,
        network: Network,
        vertex_order: DataFrame | None = None,
        regions: int | None = None,
    ):
        self.spark = network.spark
        costs = network.cost_columns
        self.count = regions = regions or _choose_region_count(network)
        vertex_order = (
            compute_locality_order(network, regions)
            if vertex_order is None
            else vertex_order
        )
        edges = network.edges.withColumn("keeper", F.expr("if(from_hub, dst, src)"))
        self._homes = Lookup(_partition_by_load(vertex_order, edges, regions), "vertex")

        assigned = self._homes.renamed("src", "src_home", "src_load").join(edges)
        assigned, metrics = checkpoint_with_metrics(
            self._homes.renamed("dst", "dst_home", "dst_load").join(assigned),
            negative=f"count_if(least({', '.join(costs)}, 0) < 0)",
        )
        self._has_negative = metrics["negative"] > 0
        owned = assigned.withColumn(
            "region", F.expr("if(from_hub, dst_home, src_home)")
        )
        zero_costs = ["0L"] * len(costs)
        arc_dfs = [
            owned.selectExpr(
                "region", "src", "region AS src_home", "dst", "dst_home", *costs
            ),
            # A zero-cost self-loop makes every vertex a node of its region, even if it owns no edges.
            self._homes.rows.selectExpr(
                "region", "vertex", "region", "vertex", "region", *zero_costs
            ),
        ]
        if network.has_hubs:
            hub_replicas = (
                owned.filter("region != src_home")
                .selectExpr("src_home", "src", "region")
                .distinct()
            )
            arc_dfs.append(
                hub_replicas.selectExpr(
                    "src_home", "src", "src_home", "src", "region", *zero_costs
                )
            )
        halos = _build_halos(
            assigned.filter("NOT from_hub"), regions, network.size // regions
        )
        arc_dfs += [
            halo.join(assigned.filter("NOT from_hub")).select(*arc_dfs[0].columns)
            for halo in halos[-1:]
        ]
        arcs = reduce(DataFrame.union, arc_dfs).repartition(regions, "region")
        schema = ", ".join(
            [REGION_SCHEMA, *(f"{cost} array<bigint>" for cost in costs)]
        )
        packed = arcs.groupBy("region").applyInArrow(
            lambda table: _pack_region(table, costs), schema
        )
        self._saved = materialize_bucketed(packed, "region", regions)
        self._regions = bind_to_session(
            self._saved, create_loop_session(self.spark, regions)
        )
        release(assigned, *(halo.rows for halo in halos))

    def distances(self, source: str) -> DataFrame:
        """Return `(vertex, distance)` for reachable vertices. Raises `NegativeCycleError` on a reachable negative cycle."""
        seed = create_local_table(
            self.spark,
            [(source, 0, True)],
            "vertex string, distance bigint, active boolean",
        )
        return self.finish(seed)

    def finish(
        self,
        initial_state: DataFrame,
        labels: Mapping[str, str] = DISTANCE_LABELS,
        budget: int = UNREACHED,
    ) -> DataFrame:
        """Run searches from `initial_state (vertex, *labels, active)` to convergence and return `(vertex, *labels)`.

        `labels` maps each search's column to the cost that it sums. A null cost excludes the edge from that search.
        No search goes beyond `budget`.
        """
        advance = partial(_advance_region, budget=budget)
        finalize = partial(_compute_region_distances, budget=budget)
        costs = list(labels.values())
        unpivot_sql = f"posexplode(array({', '.join(labels)})) AS (search, distance)"
        assigned = initial_state.join(self._homes.rows, "vertex").selectExpr(
            "region", "vertex", "active", unpivot_sql
        )
        seed = assigned.filter("distance IS NOT NULL").selectExpr(
            "region",
            "search",
            "vertex",
            "distance",
            "active",
            "bigint(NULL) AS node",
            "-1L AS via",
        )
        entries = bind_to_session(seed, self._regions.sparkSession)
        superseded = []
        for step in count():
            state, metrics = checkpoint_with_metrics(
                entries,
                busy="collect_set(if(active, region, NULL))",
                looping="count_if(distance IS NULL)",
            )
            release(*superseded)
            superseded = [state]
            if metrics["looping"]:
                raise NegativeCycleError(
                    state.filter("distance IS NULL").select("vertex")
                )
            if not metrics["busy"]:
                break
            if self._has_negative and step >= 8 and step.bit_count() == 1:
                for search in range(len(labels)):
                    self._refuse_cycles(state.filter(F.col("search") == search))
            is_active = F.expr(f"region IN ({', '.join(map(str, metrics['busy']))})")
            advanced = _meet(
                self._regions.filter(is_active),
                state.filter(is_active),
                advance,
                costs,
                ENTRY_SCHEMA,
            )
            entries = advanced.union(state.filter(~is_active).coalesce(self.count))
        schema = ", ".join(
            [
                "vertex string",
                *(f"search_{search} bigint" for search in range(len(labels))),
            ]
        )
        min_distances = (
            F.min(f"search_{search}").alias(label)
            for search, label in enumerate(labels)
        )
        result = cut(
            _meet(self._regions, state, finalize, costs, schema)
            .groupBy("vertex")
            .agg(*min_distances)
        )
        release(state)
        return bind_to_session(result, self.spark)

    def release(self) -> None:
        """Delete the materialized regions. Distances that were already computed stay readable."""
        release(self._saved, self._homes.rows)

    def _refuse_cycles(self, state: DataFrame) -> None:
        """Raise `NegativeCycleError` if the `via` pointers form a cycle.

        An entry's `via` changes only when its distance decreases, so any such cycle is negative.
        """
        accepted = bind_to_session(
            state.filter("NOT active AND node IS NOT NULL"), self.spark
        )
        cycle_nodes, has_cycle = find_cycle_vertices(
            accepted.selectExpr("node AS vertex", "via AS ancestor")
        )
        if has_cycle:
            raise NegativeCycleError(
                accepted.join(cycle_nodes.toDF("node"), "node")
                .select("vertex")
                .distinct()
            )


class AnyDepth:
    """Context manager for searches over `network` that switches to regions once the graph proves to be deep.

    Regions then finish the current search and all later ones. They are built at most once and deleted on exit;
    results stay readable. They are sized for the labels of the search that builds them, and for at least
    `max_labels`.
    """

    def __init__(self, network: Network, max_labels: int = 1):
        self.network = network
        self._regional = None
        self._most_labels = max_labels

    def __enter__(self) -> "AnyDepth":
        return self

    def __exit__(self, *_) -> None:
        if self._regional:
            self._regional.release()

    def search(self, seeds: DataFrame, labels: Mapping[str, str]) -> DataFrame:
        """Return the same result as `network.search`."""
        for progress in self.network.searching(seeds, labels):
            if (
                is_deep(progress, self.network.size)
                or self._regional
                and not progress.settled
            ):
                return self._regions_for(labels).finish(progress.state, labels)
        return progress.state.drop("active")

    def areas(self, starts: Sequence[str], budget: int) -> DataFrame:
        """Return `(start, vertex, distance)` for the vertices that each of `starts` reaches within `budget`.

        An area has rows only for the vertices it reaches and is small by design, so only the step count can show
        that it is deep. The areas that have not converged by then become the searches of a single regional run.
        """
        start_vertices = self.network.vertices.filter(F.col("vertex").isin(*starts))
        seeds = start_vertices.selectExpr("vertex AS start", "vertex", "0L AS distance")
        for progress in self.network.searching(
            seeds, DISTANCE_LABELS, keys=["start"], budget=budget
        ):
            state = progress.state
            if progress.settled:
                return state.drop("active")
            if progress.steps >= MAX_PLAIN_STEPS:
                break
        pending = [
            row.start
            for row in state.filter("active").select("start").distinct().collect()
        ]
        labels = {f"from_{i}": "weight" for i in range(len(pending))}
        is_pending = F.col("start").isin(pending)
        pivot_cols = (
            F.min(F.when(F.col("start") == start, F.col("distance")))
            for start in pending
        )
        pivoted = (
            state.filter(is_pending)
            .groupBy("vertex")
            .agg(F.max("active"), *pivot_cols)
            .toDF("vertex", "active", *labels)
        )
        unpivot_expr = F.inline(
            F.arrays_zip(
                F.lit(pending).alias("start"), F.array(*labels).alias("distance")
            )
        )
        completed = (
            self._regions_for(labels)
            .finish(pivoted, labels, budget)
            .select("vertex", unpivot_expr)
        )
        return (
            state.filter(~is_pending)
            .drop("active")
            .unionByName(completed.filter("distance IS NOT NULL"))
        )

    def _regions_for(self, labels: Mapping[str, str]) -> RegionalGraph:
        if not self._regional:
            num_regions = _choose_region_count(
                self.network, max(len(labels), self._most_labels)
            )
            self._regional = RegionalGraph(self.network, regions=num_regions)
        return self._regional


def search_any_depth(
    network: Network, seeds: DataFrame, labels: Mapping[str, str]
) -> DataFrame:
    """Return the same result as `network.search`, switching to regions if the graph turns out to be deep."""
    with AnyDepth(network) as searcher:
        return searcher.search(seeds, labels)


def is_deep(progress: SearchState, num_edges: int) -> bool:
    """Return whether an unfinished search should switch to regions.

    The reached set grows exponentially with the steps in a shallow graph, but only polynomially on a road network.
    """
    is_slow = progress.reached < min(progress.steps**3, num_edges / 100)
    return not progress.settled and progress.steps >= (
        MIN_PLAIN_STEPS if is_slow else MAX_PLAIN_STEPS
    )


class _RegionSearch:
    """State of one search in one region: its usable edges, and the best of `entries` for each node that has any."""

    def __init__(self, packed: pa.Table, entries: pa.Table, search: int, cost: str):
        self.search = search
        self.region = packed["region"][0].as_py()
        self.names = packed["names"][0].values
        self.homes, offsets, heads = (
            packed[name][0].values.to_numpy() for name in ("homes", "starts", "heads")
        )
        weights = packed[cost][0].values
        has_cost = weights.is_valid().to_numpy(zero_copy_only=False)
        self.edges = EdgeArrays(
            np.append(0, has_cost.cumsum())[offsets],
            heads[has_cost],
            weights.drop_null().to_numpy(),
        )
        local_nodes = np.flatnonzero(self.homes == self.region)
        nodes = local_nodes[
            pc.index_in(entries["vertex"], self.names.take(local_nodes)).to_numpy()
        ]
        candidates, is_active, via = (
            entries[name].to_numpy() for name in ("distance", "active", "via")
        )
        # On a tie, prefer the previously accepted entry over a new candidate.
        order = np.lexsort((is_active, candidates, nodes))
        best = order[np.diff(nodes[order], prepend=-1) > 0]
        self.entered = nodes[best]
        self.is_fresh = is_active[best]
        self.via = via[best]
        self.distances = np.full(len(self.homes), UNREACHED)
        self.distances[self.entered] = candidates[best]


def _choose_region_count(network: Network, searches: int = 1) -> int:
    load = network.size * math.ceil(searches / SEARCHES_PER_REGION)
    return max(
        choose_partition_count(network.spark, load),
        math.ceil(network.size / MAX_REGION_EDGES),
    )


def _partition_by_load(
    vertex_order: DataFrame, edges: DataFrame, regions: int
) -> DataFrame:
    """Assign vertices to regions of similar edge count and return `(vertex, region, load)`.

    Range partitioning balances row counts, so each vertex is exploded in proportion to the edges it owns.
    """
    loads = edges.selectExpr("keeper AS vertex").unionByName(
        vertex_order, allowMissingColumns=True
    )
    loads = loads.groupBy("vertex").agg(
        F.max("place").alias("place"), F.count("*").alias("load")
    )
    exploded = loads.selectExpr(
        "*", f"explode(sequence(1, load, {EDGES_PER_ROW})) AS edge"
    )
    partitioned = exploded.repartitionByRange(regions, "place", "vertex").withColumn(
        "region", F.spark_partition_id()
    )
    return partitioned.filter("edge = 1").select("vertex", "region", "load")


def _build_halos(
    assigned_edges: DataFrame, regions: int, edges_per_region: int
) -> list[Lookup]:
    """Return successively wider halos `(region, src)`: outside vertices whose edges are replicated into the region.

    Replication only saves steps. The halos stop growing before they could double the size of any region, so a graph
    in which every vertex is near a boundary gets none.
    """
    halos = []
    home_edges = assigned_edges.withColumn("region", F.col("src_home"))
    # The top-k sketch detects a skewed region. With very many regions and no outlier, the mean estimates their size.
    max_size_sql = (
        f"greatest(get(approx_top_k(region, 1), 0).count, count(*) div {regions})"
    )
    for _ in range(MARGIN_WIDTH):
        edges = reduce(
            DataFrame.unionByName,
            (halo.join(assigned_edges) for halo in halos[-1:]),
            home_edges,
        )
        external = edges.filter(
            f"dst_home != region AND dst_load <= {MARGIN_DEGREE}"
        ).selectExpr("region", "dst AS src")
        next_halo = Lookup(external.distinct(), "src", most=max_size_sql)
        if (
            next_halo.is_empty
            or next_halo.measured["most"] * MARGIN_DEGREE > edges_per_region
        ):
            release(next_halo.rows)
            break
        halos.append(next_halo)
    return halos


def _meet(
    regions: DataFrame,
    entries: DataFrame,
    func: Callable,
    costs: Sequence[str],
    schema: str,
) -> DataFrame:
    """Cogroup the entries with their regions and apply `func`, without shuffling the regions."""
    aliased = entries.select(*(F.col(name).alias(name) for name in entries.columns))
    cogrouped = regions.groupBy("region").cogroup(aliased.groupBy("region"))
    return cogrouped.applyInArrow(
        lambda packed, region_entries: func(packed, region_entries, costs), schema
    )


def _pack_region(arcs: pa.Table, costs: Sequence[str]) -> pa.Table:
    """Pack a region's arcs into one `REGION_SCHEMA` row in compressed sparse row (CSR) form.

    A node is identified by its name and home region, so each region has its own replica of a hub.
    """
    names = pa.concat_arrays(
        [*arcs["src"].chunks, *arcs["dst"].chunks]
    ).dictionary_encode()
    homes = np.concatenate([arcs["src_home"], arcs["dst_home"]], dtype=np.int64)
    node_keys, node_indices = np.unique(
        homes << 32 | names.indices.to_numpy(), return_inverse=True
    )
    tails, heads = node_indices.reshape(2, -1)
    order = np.argsort(tails, kind="stable")
    arrays: dict[str, Sequence] = {
        "names": names.dictionary.take(node_keys & 0xFFFFFFFF),
        "homes": (node_keys >> 32).astype(np.int32),
        "starts": np.searchsorted(tails[order], np.arange(len(node_keys) + 1)),
        "heads": heads[order],
        **{cost: arcs[cost].combine_chunks().take(order) for cost in costs},
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.table({"region": arcs["region"][:1], **list_columns})


def _iter_region_searches(
    packed: pa.Table, entries: pa.Table, costs: Sequence[str]
) -> Iterator[_RegionSearch]:
    for search, cost in enumerate(costs):
        yield _RegionSearch(
            packed, entries.filter(pc.equal(entries["search"], search)), search, cost
        )


def _advance_region(
    packed: pa.Table, entries: pa.Table, costs: Sequence[str], budget: int
) -> pa.Table:
    return pa.concat_tables(
        _compute_next_entries(state, budget)
        for state in _iter_region_searches(packed, entries, costs)
    )


def _compute_next_entries(state: _RegionSearch, budget: int) -> pa.Table:
    """Relax the region's edges and return its accepted entries and its candidate distances for other regions.

    Nodes on a negative cycle are returned with null distances.
    """
    origins, on_cycle = state.edges.relax(
        state.distances, state.entered[state.is_fresh], budget
    )
    via = state.region << 32 | origins
    via[state.entered] = np.where(
        origins[state.entered] == state.entered, state.via, via[state.entered]
    )
    is_remote = state.homes != state.region
    emitted = np.concatenate(
        [
            state.entered,
            np.flatnonzero(on_cycle | is_remote & (state.distances < UNREACHED)),
        ]
    )
    return pa.table(
        {
            "region": state.homes[emitted],
            "search": np.full(len(emitted), state.search, np.int32),
            "vertex": state.names.take(emitted),
            "distance": pa.array(state.distances[emitted], mask=on_cycle[emitted]),
            "active": is_remote[emitted],
            "node": state.region << 32 | emitted,
            "via": via[emitted],
        }
    )


def _compute_region_distances(
    packed: pa.Table, entries: pa.Table, costs: Sequence[str], budget: int
) -> pa.Table:
    """Compute each search's distances to all of the region's vertices from the final distances of its entries."""
    local_nodes = np.flatnonzero(
        packed["homes"][0].values.to_numpy() == packed["region"][0].as_py()
    )
    columns = {}
    for state in _iter_region_searches(packed, entries, costs):
        state.edges.relax(state.distances, state.entered, budget)
        columns[f"search_{state.search}"] = pa.array(
            state.distances[local_nodes], mask=state.distances[local_nodes] == UNREACHED
        )
    is_reached = reduce(pc.or_, map(pc.is_valid, columns.values()))
    return pa.table(
        {"vertex": packed["names"][0].values.take(local_nodes), **columns}
    ).filter(is_reached)
