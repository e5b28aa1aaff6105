"""Solve many independent routing problems, given as stops `(route_id, stop_no, x, y)`.

Duplicate rows and stops without coordinates are dropped. Routes are open: they do not return to the start.
A route with up to `MAX_STOPS_PER_TASK` stops is solved in a single task; larger ones are delegated to `long_routes`.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypath.functions import stop_arrays
from tallypath.operators.joins import Lookup
from tallypath.operators.routes import long_routes
from tallypath.operators.routes.matrices import filter_valid_stops
from tallypath.runtime.lineage import materialize
from tallypath.runtime.sizing import get_shuffle_partitions

MAX_STOPS_PER_TASK = 20_000

_VISITS_SCHEMA = "visits array<bigint>, length_micro bigint"


def nearest_neighbour_routes(stops: DataFrame) -> DataFrame:
    """Return `(route_id, visits, length_micro)` using the nearest-neighbour heuristic from each route's first stop."""

    def solve_distributed(long_route_stops: DataFrame) -> DataFrame:
        return long_routes.collect_visits(
            long_routes.order_by_nearest_neighbour(long_route_stops)
        )

    return _solve_routes(
        stops,
        partial(_compute_visits, stop_arrays.nearest_neighbour),
        solve_distributed,
        _VISITS_SCHEMA,
    ).drop("stops")


def search_routes(stops: DataFrame) -> DataFrame:
    """Return `(route_id, stops, visits, length_micro)` with an optimized visit order for each route.

    The result is optimal for up to eight stops. Otherwise it is no longer than the nearest-neighbour route,
    at most twice the optimal length, and 2-opt optimal (reversing a segment cannot shorten it).
    """

    def solve_distributed(long_route_stops: DataFrame) -> DataFrame:
        return long_routes.collect_visits(long_routes.optimize_routes(long_route_stops))

    return _solve_routes(
        stops,
        partial(_compute_visits, stop_arrays.short_order),
        solve_distributed,
        _VISITS_SCHEMA,
    )


def route_lower_bounds(stops: DataFrame) -> DataFrame:
    """Return each route's length in listed order and a lower bound on its length in any order.

    The output columns are `(route_id, stops, listed_micro, bound_micro)`.
    """

    def solve_local(points: np.ndarray, _: np.ndarray) -> dict[str, np.ndarray]:
        tree = stop_arrays.spanning_tree(points)
        return {
            "listed_micro": stop_arrays.path_lengths(points),
            "bound_micro": tree.weights.sum(axis=1),
        }

    return _solve_routes(
        stops,
        solve_local,
        long_routes.lower_bounds,
        "listed_micro bigint, bound_micro bigint",
    )


def _compute_visits(
    find_order: Callable, points: np.ndarray, stop_numbers: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    order = find_order(points)
    offsets = np.arange(len(points) + 1) * points.shape[1]
    visits = pa.ListArray.from_arrays(
        offsets, np.take_along_axis(stop_numbers, order, axis=1).ravel()
    )
    return {"visits": visits, "length_micro": stop_arrays.path_lengths(points, order)}


def _solve_routes(
    stops: DataFrame,
    solve_local: Callable,
    solve_distributed: Callable,
    result_schema: str,
) -> DataFrame:
    """Apply `solve_local` to routes that fit in one task and `solve_distributed` to the rest.

    Each short route is aggregated into one row, and routes of equal size in a batch are solved together.
    """

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["stops"].value_lengths().to_numpy()
            for size in np.unique(sizes):
                group = batch.filter(sizes == size)
                stop_numbers, x, y = (
                    field.to_numpy().reshape(-1, size)
                    for field in group["stops"].flatten().flatten()
                )
                results = solve_local(x + 1j * y, stop_numbers)
                yield pa.record_batch(
                    {
                        "route_id": group["route_id"],
                        "stops": sizes[sizes == size],
                        **results,
                    }
                )

    def solve_short_routes(short_route_stops: DataFrame) -> DataFrame:
        return (
            short_route_stops.repartition(
                get_shuffle_partitions(stops.sparkSession), "route_id"
            )
            .groupBy("route_id")
            .agg(
                F.sort_array(F.collect_list(F.struct("stop_no", "x", "y"))).alias(
                    "stops"
                )
            )
            .mapInArrow(solve_batches, f"route_id bigint, stops int, {result_schema}")
        )

    valid_stops = filter_valid_stops(stops)
    oversized = (
        valid_stops.groupBy("route_id")
        .count()
        .filter(F.col("count") > MAX_STOPS_PER_TASK)
    )
    if oversized.isEmpty():
        return solve_short_routes(valid_stops)
    long_route_ids = Lookup(oversized, "route_id")
    return solve_short_routes(
        long_route_ids.join(valid_stops, "left_anti")
    ).unionByName(
        solve_distributed(materialize(long_route_ids.join(valid_stops, "left_semi")))
    )
