"""Distributed routing for routes too large for one task. Each task processes at most a few blocks of stops.

The results are exact, at the cost of many Spark jobs and, for the spanning tree, an all-pairs block comparison.
A route is a DataFrame of stops `(route_id, stop_no, x, y, position)`, with zero-based positions.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallypath.functions import stop_arrays
from tallypath.functions.geometry import distance_micro, array_distance_micro
from tallypath.operators.graph.components import spanning_forest
from tallypath.operators.joins import Lookup
from tallypath.operators.ordering import (
    collect_sorted_blocks,
    latest_per_key,
    top_k_per_group,
    with_running_totals,
)
from tallypath.operators.routes.matrices import build_stop_pairs
from tallypath.runtime.lineage import cut, checkpoint_and_count, materialize, release

STOPS_PER_BLOCK = 2_000
# Rounding to micro-units can violate the triangle inequality by up to this much.
ROUNDING_TOLERANCE = 2

# Z-order (Morton) code: sorting by the interleaved bits of x and y mostly keeps nearby stops in adjacent rows.
_Z_ORDER_EXPR = """aggregate(
    sequence(31, 0), 0L, (code, bit) -> shiftleft(code, 2) | bigint(2 * getbit(x, bit) + getbit(y, bit)))"""
_ROUTE_SCHEMA = "route_id bigint, stop_no bigint, x int, y int, position bigint"


def order_by_nearest_neighbour(stops: DataFrame) -> DataFrame:
    """Order each route's stops with the nearest-neighbour heuristic.

    Each iteration extends the route using only the candidates nearest to its head (the last visited stop),
    until a stop outside the candidate set could be closer.
    """
    max_candidates = 2 * STOPS_PER_BLOCK
    route = materialize(
        top_k_per_group(stops, ["route_id"], ["stop_no"], 1).selectExpr(
            *stops.columns, "0L AS position"
        )
    )
    while not (
        unvisited := stops.join(route, ["route_id", "stop_no"], "left_anti")
    ).isEmpty():
        heads = latest_per_key(route, ["route_id"], ["position"]).select(
            "route_id", F.struct("*").alias("head")
        )
        with_head = Lookup(heads, "route_id").join(
            unvisited.withColumn("here", F.struct("x", "y"))
        )
        candidates = top_k_per_group(
            with_head,
            ["route_id"],
            [distance_micro("head", "here"), "stop_no"],
            max_candidates,
        )
        next_stops = candidates.groupBy("route_id").applyInArrow(
            lambda near: _walk_nearest_neighbours(near, max_candidates), _ROUTE_SCHEMA
        )
        route, previous_route = materialize(route.union(next_stops)), route
        release(previous_route)
    return route


def order_by_spanning_tree(stops: DataFrame) -> DataFrame:
    """Order stops by first visit in an Euler tour of their minimum spanning tree.

    The resulting route is at most twice the tree's weight. Each arc of the Euler tour points to its successor,
    and pointer doubling computes its distance from the end of the tour.
    """
    neighbour_window = Window.partitionBy("here").orderBy("other")
    next_neighbour = F.coalesce(
        F.lead("other").over(neighbour_window), F.first("other").over(neighbour_window)
    )
    euler_tour = (
        _compute_mst_edges(stops)
        .selectExpr("route_id", "stack(2, src, dst, dst, src) AS (here, other)")
        .select(
            "route_id",
            F.array("other", "here").alias("arc"),
            F.array("here", next_neighbour).alias("next"),
        )
    )
    last_arcs = Lookup(
        euler_tour.groupBy("route_id").agg(F.min("arc").alias("last")), "route_id"
    )
    pointers = materialize(
        last_arcs.join(euler_tour).selectExpr(
            "arc", "if(arc = last, NULL, next) AS next", "1L AS to_end"
        )
    )
    while not (unresolved := pointers.filter("next IS NOT NULL")).isEmpty():
        doubled = unresolved.join(pointers.toDF("next", "further", "more"), "next")
        previous_pointers = pointers
        pointers = materialize(
            pointers.filter("next IS NULL").union(
                doubled.selectExpr("arc", "further", "to_end + more")
            )
        )
        release(previous_pointers)
    first_visits = pointers.groupBy(F.expr("arc[1] AS name")).agg(
        F.max("to_end").alias("to_end")
    )
    with_first_visit = stops.join(
        first_visits, F.expr("name = concat(route_id, ':', stop_no)"), "left"
    )
    numbered = with_running_totals(
        with_first_visit, ["route_id"], [F.desc("to_end")], number=F.lit(1)
    )
    release(pointers)
    return numbered.selectExpr(*stops.columns, "number - 1 AS position")


def optimize_routes(stops: DataFrame) -> DataFrame:
    """Apply 2-opt to the shorter of each route's nearest-neighbour and spanning-tree orderings."""
    greedy_routes = order_by_nearest_neighbour(stops)
    mst_routes = order_by_spanning_tree(stops)
    lengths = _compute_route_lengths(greedy_routes).join(
        _compute_route_lengths(mst_routes).selectExpr(
            "route_id", "length_micro AS tree_micro"
        ),
        "route_id",
    )
    shorter_mst_ids = Lookup(
        lengths.filter("tree_micro < length_micro").select("route_id"), "route_id"
    )
    return two_opt(
        materialize(
            shorter_mst_ids.join(greedy_routes, "left_anti").unionByName(
                shorter_mst_ids.join(mst_routes, "left_semi")
            )
        )
    )


def two_opt(route: DataFrame) -> DataFrame:
    """Apply 2-opt segment reversals until none shortens the route.

    Each pass splits the route at the leg pairs with the largest savings and reorders the resulting segments.
    """
    superseded = []
    while True:
        moves = _map_block_pairs(
            _find_candidate_block_pairs(route),
            _compute_reversal_savings,
            "saving bigint, first bigint, second bigint",
        )
        # Deduplicate on the second leg: a long leg can be the best match for many others, but fits only one move.
        savings_order = [F.desc("saving"), "first", "second"]
        deduplicated = top_k_per_group(moves, ["route_id", "second"], savings_order, 1)
        best_moves, move_count = checkpoint_and_count(
            top_k_per_group(deduplicated, ["route_id"], savings_order, STOPS_PER_BLOCK)
        )
        if not move_count:
            return route
        # A reversal often enables more nearby, so use any spare block capacity to also split at the surrounding legs.
        margin = STOPS_PER_BLOCK // move_count
        split_points = best_moves.selectExpr(
            "route_id", "explode(array(first + 1, second + 1)) AS at"
        ).selectExpr(
            "route_id",
            f"explode(sequence(at - {margin}, at + {margin})) AS position",
            "1 AS starts",
        )
        flagged = route.join(
            split_points.distinct(), ["route_id", "position"], "left"
        ).fillna({"starts": 0})
        segmented = cut(
            with_running_totals(
                flagged, ["route_id"], ["position"], piece=F.col("starts")
            )
        )
        endpoint_aggs = [
            F.expr(f"{agg}(struct(position, x, y)) AS {agg}") for agg in ("min", "max")
        ]
        segments_by_route = (
            segmented.groupBy("route_id", "piece")
            .agg(*endpoint_aggs)
            .groupBy("route_id")
        )
        offsets = segments_by_route.applyInArrow(
            _compute_segment_offsets,
            "route_id bigint, piece bigint, shift bigint, direction bigint",
        )
        with_offsets = Lookup(offsets, "route_id", "piece").join(segmented)
        route = materialize(
            with_offsets.selectExpr(
                "route_id",
                "stop_no",
                "x",
                "y",
                "shift + direction * position AS position",
            )
        )
        release(best_moves, segmented, *superseded)
        superseded = [route]


def lower_bounds(stops: DataFrame) -> DataFrame:
    """Compute each route's length in `stop_no` order and its minimum spanning tree lower bound.

    Returns `(route_id, stops, listed_micro, bound_micro)`.
    """
    listed_routes = with_running_totals(
        stops, ["route_id"], ["stop_no"], position=F.lit(1)
    )
    bounds = (
        _compute_mst_edges(stops)
        .groupBy("route_id")
        .agg(F.sum("weight").alias("bound_micro"))
    )
    return (
        _compute_route_lengths(listed_routes)
        .withColumnRenamed("length_micro", "listed_micro")
        .join(bounds, "route_id", "left")
        .fillna(0)
    )


def collect_visits(route: DataFrame) -> DataFrame:
    """Collect each route's stops in visit order as `(route_id, stops, length_micro, visits)`.

    Stops are sorted into blocks first, so only the final merge of the blocks runs in a single task.
    """
    blocks = collect_sorted_blocks(
        route, "route_id", ["position", "stop_no"], STOPS_PER_BLOCK, "part"
    )
    visits = F.expr(
        "flatten(sort_array(collect_list(struct(block_no, part.stop_no AS part))).part) AS visits"
    )
    return _compute_route_lengths(route).join(
        blocks.groupBy("route_id").agg(visits), "route_id"
    )


def _compute_mst_edges(stops: DataFrame) -> DataFrame:
    """Return each route's minimum spanning tree as `(route_id, src, dst, weight)`, with `route_id:stop_no` vertex IDs.

    An edge that is not in the MST of its own block pair can be pruned, as the global MST does not need it either.
    """
    candidate_edges = _map_block_pairs(
        _build_block_pairs(_split_into_blocks(stops)),
        _compute_block_mst_edges,
        "a bigint, b bigint, weight bigint",
    )
    edges = candidate_edges.selectExpr(
        "concat(route_id, ':', a) AS src", "concat(route_id, ':', b) AS dst", "weight"
    )
    return spanning_forest(edges).selectExpr(
        "bigint(substring_index(src, ':', 1)) AS route_id", "*"
    )


def _build_legs(route: DataFrame) -> DataFrame:
    """Return legs `(route_id, position, here, next)`, padded with a null `here` first and a null `next` last."""
    origins = route.selectExpr("route_id", "position", "struct(x, y) AS here")
    destinations = route.selectExpr(
        "route_id", "position - 1 AS position", "struct(x, y) AS next"
    )
    return origins.join(destinations, ["route_id", "position"], "full")


def _compute_route_lengths(route: DataFrame) -> DataFrame:
    length = F.coalesce(F.sum(distance_micro("here", "next")), F.lit(0))
    return (
        _build_legs(route)
        .groupBy("route_id")
        .agg(F.expr("int(count(here)) AS stops"), length.alias("length_micro"))
    )


def _split_into_blocks(df: DataFrame) -> DataFrame:
    return collect_sorted_blocks(
        df, "route_id", df.columns[1:], STOPS_PER_BLOCK, "rows"
    )


def _build_block_pairs(blocks: DataFrame) -> DataFrame:
    return build_stop_pairs(
        blocks.withColumnRenamed("block_no", "stop_no"), stops_per_lane=1
    ).filter("src <= dst")


def _find_candidate_block_pairs(route: DataFrame) -> DataFrame:
    """Return the pairs of leg blocks that may contain an improving 2-opt move.

    A move can improve the route only if the distance between the two legs' origins is less than their combined
    length. Each block holds nearby legs of similar length, and its bounding box pads each origin by the leg's
    length, so block pairs with disjoint bounding boxes can be pruned.
    """
    length_sql = "hypot(double(next.x) - here.x, double(next.y) - here.y)"
    reach_sql = f"coalesce({length_sql} + 1, {2**33}) AS reach"
    legs = _build_legs(route).selectExpr(
        "route_id",
        "position",
        "here.*",
        "next.x AS next_x",
        "next.y AS next_y",
        reach_sql,
    )
    blocks = _split_into_blocks(
        legs.selectExpr(
            "route_id",
            "int(log(16, reach)) AS scale",
            f"{_Z_ORDER_EXPR} AS z",
            *legs.columns[1:],
        )
    )
    bbox_exprs = [
        f"array_{bound}(transform(rows, leg -> coalesce(leg.{axis}, 0) {sign} leg.reach)) AS {bound}_{axis}"
        for axis in "xy"
        for bound, sign in (("min", "-"), ("max", "+"))
    ]
    overlap_condition = " AND ".join(
        f"a.min_{axis} <= b.max_{axis} AND b.min_{axis} <= a.max_{axis}"
        for axis in "xy"
    )
    return _build_block_pairs(blocks.selectExpr("*", *bbox_exprs)).filter(
        overlap_condition
    )


def _map_block_pairs(
    pairs: DataFrame, func: Callable[[pa.Table, pa.Table], dict], result_schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for route_id, *pair in zip(*batch.columns):
                result = pa.record_batch(
                    func(*(pa.Table.from_struct_array(block.values) for block in pair))
                )
                yield result.add_column(
                    0, "route_id", pa.repeat(route_id, result.num_rows)
                )

    return pairs.selectExpr("route_id", "a.rows AS a", "b.rows AS b").mapInArrow(
        map_batches, f"route_id long, {result_schema}"
    )


def _to_complex_points(table: pa.Table, prefix: str = "") -> np.ndarray:
    return table[f"{prefix}x"].to_numpy() + 1j * table[f"{prefix}y"].to_numpy()


def _walk_nearest_neighbours(near: pa.Table, max_candidates: int) -> pa.Table:
    near = near.sort_by("stop_no").flatten()
    points = np.append(_to_complex_points(near, "head.")[0], _to_complex_points(near))
    (order,) = stop_arrays.nearest_neighbour(points[None])
    head_distances = array_distance_micro(points[order], points[0])
    search_radius = (
        head_distances[:-1]
        + array_distance_micro(points[order[1:]], points[order[:-1]])
        + ROUNDING_TOLERANCE
    )
    is_exact = (
        (len(near) < max_candidates)
        | (head_distances[:-1] == 0)
        | (search_radius < head_distances.max())
    )
    stop_indices = order[1:][np.logical_and.accumulate(is_exact)] - 1
    positions = near["head.position"][0].as_py() + 1 + np.arange(len(stop_indices))
    return (
        near.select(["route_id", "stop_no", "x", "y"])
        .take(stop_indices)
        .append_column("position", pa.array(positions))
    )


def _compute_reversal_savings(a: pa.Table, b: pa.Table) -> dict[str, np.ndarray]:
    """Find each leg of `a`'s best improving 2-opt move with a leg of `b`, if any. `first` is the earlier position."""

    def distance_or_zero(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return array_distance_micro(np.nan_to_num(start), np.nan_to_num(end)) * (
            np.isfinite(start) & np.isfinite(end)
        )

    a_from = _to_complex_points(a)[:, None]
    a_to = _to_complex_points(a, "next_")[:, None]
    b_from = _to_complex_points(b)
    b_to = _to_complex_points(b, "next_")
    a_positions = a["position"].to_numpy()
    b_positions = b["position"].to_numpy()
    savings = (
        distance_or_zero(a_from, a_to)
        + distance_or_zero(b_from, b_to)
        - distance_or_zero(a_from, b_from)
        - distance_or_zero(a_to, b_to)
    )
    savings[a_positions[:, None] == b_positions] = 0
    max_savings = savings.max(axis=1)
    is_improving = savings.max(axis=1) > 0
    first, second = np.sort(
        [a_positions[is_improving], b_positions[savings.argmax(axis=1)][is_improving]],
        axis=0,
    )
    return {"saving": max_savings[is_improving], "first": first, "second": second}


def _compute_segment_offsets(segments: pa.Table) -> pa.Table:
    """Reorder segments with 2-opt and return their offsets. A stop's new position is `shift + direction * position`."""
    segments = segments.sort_by("piece").flatten()
    endpoints = np.stack(
        [_to_complex_points(segments, "min."), _to_complex_points(segments, "max.")],
        axis=1,
    ).reshape(1, -1)
    segment_order, is_reversed = np.divmod(
        stop_arrays.two_opt(endpoints, np.arange(endpoints.size)[None], unit=2)[0, ::2],
        2,
    )
    first = segments["min.position"].to_numpy()[segment_order]
    last = segments["max.position"].to_numpy()[segment_order]
    new_last = np.cumsum(last - first + 1) - 1
    reordered = segments.select(["route_id", "piece"]).take(segment_order)
    shift = np.where(is_reversed, new_last + first, new_last - last)
    return reordered.append_column("shift", pa.array(shift)).append_column(
        "direction", pa.array(1 - 2 * is_reversed)
    )


def _compute_block_mst_edges(a: pa.Table, b: pa.Table) -> dict[str, np.ndarray]:
    combined = a if a.equals(b) else pa.concat_tables([a, b])
    stop_numbers = combined["stop_no"].to_numpy()
    tree = stop_arrays.spanning_tree(_to_complex_points(combined)[None])
    return {
        "a": stop_numbers,
        "b": stop_numbers[tree.parents[0]],
        "weight": tree.weights[0],
    }
