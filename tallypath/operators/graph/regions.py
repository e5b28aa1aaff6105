"""Balanced graph partitioning that keeps neighbours in the same region.

The vertices are given a linear order in which neighbours tend to be close, which is then split into equal ranges. See
Aydin, Bateni and Mirrokni, "Distributed balanced partitioning via linear embedding" (2016).
"""

import random
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypath.operators.graph.network import Network
from tallypath.operators.joins import Lookup
from tallypath.operators.ordering import with_global_rank, limit_by_group_quota
from tallypath.runtime.lineage import materialize, materialize_with_metrics, release

# An initial cluster contains vertices within this many hops of its centre.
CLUSTER_RADIUS = 4
# Rounds of pointer doubling when merging clusters; n rounds collapse leader chains of up to 2**n links.
LEADER_DOUBLING_STEPS = 3
# Clusters are merged until there are at most this many per region.
CLUSTERS_PER_REGION = 2


class _RegionAssignment(NamedTuple):
    """A partitioning `rows (vertex, region, around)`; `around` maps each region to the vertex's neighbour count in it."""

    rows: DataFrame
    room: list[int]
    outside: int
    restless: int


def compute_locality_order(network: Network, num_regions: int) -> DataFrame:
    """Return `(vertex, place)` such that sorting by `place` keeps the clusters of every level contiguous.

    Each vertex joins the vertex with the lowest hash within `CLUSTER_RADIUS` hops. After that, each cluster merges
    into a neighbour with which it shares many edges, so every level shrinks by a factor. The order does not rely on
    how vertices are named, and a cluster may have any size because the lower levels still order its vertices.
    """
    seeds = network.vertices.selectExpr(
        "vertex", "shiftright(xxhash64(vertex), 2) AS cluster"
    )
    clustered = next(
        network.searching(seeds, {"cluster": "0"}, steps_per_save=CLUSTER_RADIUS)
    ).state
    levels = [
        Lookup(
            clustered.select("vertex", "cluster"),
            "vertex",
            clusters="approx_count_distinct(cluster)",
        )
    ]
    edges = network.edges.selectExpr("src", "dst", "1L AS shared")
    superseded = []
    while levels[-1].measured["clusters"] > CLUSTERS_PER_REGION * num_regions:
        cut_edges = (
            levels[-1]
            .renamed("dst", "b")
            .join(levels[-1].renamed("src", "a").join(edges))
            .filter("a != b")
        )
        cluster_edges = (
            cut_edges.groupBy(F.least("a", "b"), F.greatest("a", "b"))
            .sum("shared")
            .toDF(*edges.columns)
        )
        edges, metrics = materialize_with_metrics(cluster_edges, size="count(*)")
        release(*superseded)
        superseded = [edges]
        if not metrics["size"]:
            break
        levels.append(_merge_clusters(edges, len(levels)))
    vertex_order = levels[-1].rows.selectExpr("vertex", "array(cluster) AS place")
    for level in reversed(levels[:-1]):
        parent_order = Lookup(vertex_order.toDF("cluster", "place"), "cluster")
        superseded.append(parent_order.rows)
        members = parent_order.join(level.rows, "left")
        vertex_order = members.selectExpr(
            "vertex", "array_append(coalesce(place, array()), cluster) AS place"
        )
    vertex_order = materialize(vertex_order)
    release(*superseded, *(level.rows for level in levels))
    return vertex_order


def partition_graph(
    edges: DataFrame,
    num_regions: int = 16,
    slack_pct: int = 10,
    max_movable_pct: float = 2,
) -> DataFrame:
    """Return `(vertex, region, neighbours, outside, place)`, with few neighbours `outside` each vertex's own region.

    Two distinct vertices are neighbours if any edge connects them. A region's capacity is `slack_pct` above the mean
    size, rounded up. The initial assignment splits either `compute_locality_order`, in which `place` is the rank, or
    the order by name, whichever has the smaller edge cut. Vertices then move until at most `max_movable_pct` of them
    have more neighbours in a region with spare capacity than in their own.

    In each pass some regions only receive vertices and the others only send them. No vertex then moves towards a
    neighbour that is leaving, so all moves can be applied at once and every pass lowers the sum of `outside`.
    """
    if num_regions < 1 or slack_pct < 0 or max_movable_pct < 0:
        raise ValueError(
            "There must be at least one region, and no share can be negative."
        )
    network = Network(_symmetrize_edges(edges))
    ranks = with_global_rank(
        compute_locality_order(network, num_regions), ["place", "vertex"]
    ).select("vertex", "rank")
    num_vertices = ranks.count()
    capacity = -(-num_vertices * (100 + slack_pct) // (100 * num_regions))
    region_sql = f"int(rank * {num_regions} div {num_vertices}) AS region"
    candidates = (
        _measured(
            network, ranked.selectExpr("vertex", region_sql), num_regions, capacity
        )
        for ranked in (ranks, with_global_rank(network.vertices, ["vertex"]))
    )
    assignment, discarded = sorted(candidates, key=lambda candidate: candidate.outside)
    release(discarded.rows)
    rng = random.Random(num_regions)
    while 100 * assignment.restless > max_movable_pct * num_vertices:
        available_regions = [
            region
            for region, spare_capacity in enumerate(assignment.room)
            if spare_capacity
        ]
        targets = rng.sample(
            available_regions, min(len(available_regions), num_regions // 2)
        )
        movable = assignment.rows.selectExpr(
            "vertex", "region", f"{_best_move_sql(targets)} AS move"
        ).filter("move.gain > 0")
        moves = movable.select("vertex", "move.*")
        accepted = limit_by_group_quota(
            moves,
            "target",
            assignment.room,
            [F.desc("gain"), "vertex"],
            spread_by="vertex",
        )
        moved = assignment.rows.join(accepted, "vertex", "left").selectExpr(
            "vertex", "coalesce(target, region) AS region"
        )
        assignment, previous = (
            _measured(network, moved, num_regions, capacity),
            assignment,
        )
        release(previous.rows)
    result = assignment.rows.selectExpr("vertex", "region", "neighbours", "outside")
    return result.join(ranks.toDF("vertex", "place"), "vertex")


def _merge_clusters(edges: DataFrame, level: int) -> Lookup:
    """Return `(vertex, cluster)` for the endpoints of `edges (src, dst, shared)`.

    Each endpoint picks as its leader the neighbour with which it shares the most edges. Only neighbours with a lower
    hash qualify, so the leader chains are acyclic.
    """
    neighbours = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (vertex, other)", "shared"
    )
    has_lower_hash = f"xxhash64(other, {level}) < xxhash64(vertex, {level})"
    leader = F.expr(
        f"coalesce(max(if({has_lower_hash}, struct(shared, other), NULL)).other, vertex) AS cluster"
    )
    merged = Lookup(
        neighbours.groupBy("vertex").agg(leader),
        "vertex",
        clusters="approx_count_distinct(cluster)",
    )
    for _ in range(LEADER_DOUBLING_STEPS):
        ancestors = (
            merged.renamed("cluster", "further")
            .join(merged.rows)
            .selectExpr("vertex", "further AS cluster")
        )
        merged, previous = (
            Lookup(ancestors, "vertex", clusters="approx_count_distinct(cluster)"),
            merged,
        )
        release(previous.rows)
    return merged


def _measured(
    network: Network, members: DataFrame, num_regions: int, capacity: int
) -> _RegionAssignment:
    """Count the neighbours of `members (vertex, region)` by region."""
    sizes_sql = ", ".join(
        f"count_if(region = {region})" for region in range(num_regions)
    )
    members, metrics = materialize_with_metrics(members, sizes=f"array({sizes_sql})")
    spare_capacity = [capacity - size for size in metrics["sizes"]]
    neighbour_regions = (
        network.follow(members)
        .filter("vertex != dst")
        .selectExpr("dst AS vertex", "region", "1L AS n")
    )
    neighbour_counts = (
        neighbour_regions.union(members.selectExpr("vertex", "region", "0L AS n"))
        .groupBy("vertex", "region")
        .agg(F.sum("n").alias("n"), F.expr("min(n) = 0 AS is_own"))
        .groupBy("vertex")
        .agg(
            F.expr("max_by(region, is_own) AS region"),
            F.expr("sum(n) AS neighbours"),
            F.expr("sum(if(is_own, 0, n)) AS outside"),
            F.expr("map_from_entries(collect_list(struct(region, n))) AS around"),
        )
    )
    gain = f"{_best_move_sql([region for region in range(num_regions) if spare_capacity[region]])}.gain"
    df, metrics = materialize_with_metrics(
        neighbour_counts,
        cut="coalesce(sum(outside), 0)",
        restless=f"count_if({gain} > 0)",
    )
    release(members)
    return _RegionAssignment(df, spare_capacity, metrics["cut"], metrics["restless"])


def _best_move_sql(targets: Sequence[int]) -> str:
    """Build SQL for `(gain, target)`: how many more neighbours a vertex has in the best target than in its own region."""
    moves = (
        f"named_struct('gain', around[{target}] - around[region], 'target', {target})"
        for target in targets
    )
    return f"greatest({', '.join([*moves, 'NULL'])}, named_struct('gain', 0L, 'target', region))"


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", "0 AS weight")
