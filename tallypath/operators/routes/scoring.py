"""Length calculation and ranking for a population of tours `(tour_id, itinerary)`.

A tour is an open route whose length is the sum of its legs, in millionths. All functions except
`filter_valid_tours` expect valid itineraries. Given a `DistanceTable` instead of a `CityMap`, `with_tour_length`
and `explode_tour_legs` expect a `tour` array column instead, which supports any number of cities.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallypath.functions import itineraries, tour_arrays
from tallypath.functions.itineraries import ALPHABET, city_index
from tallypath.operators.graph.distances import depot_distances
from tallypath.operators.ordering import QUANTILE_ACCURACY, with_global_rank
from tallypath.operators.routes.cities import CityMap
from tallypath.operators.routes.distance_tables import DistanceTable

TOUR_RANK_ORDER = ["length_micro", "tour_id"]


def filter_valid_tours(tours: DataFrame, alphabet: str = ALPHABET) -> DataFrame:
    """Return the tours that visit every city exactly once."""
    return tours.filter(itineraries.is_valid("itinerary", alphabet))


def encode_tours(tours: DataFrame, alphabet: str = ALPHABET) -> DataFrame:
    """Replace the `itinerary` string with `tour`, an array of city indices."""
    return tours.withColumn("tour", itineraries.encode("itinerary", alphabet)).drop(
        "itinerary"
    )


def decode_tours(tours: DataFrame, alphabet: str = ALPHABET) -> DataFrame:
    """Replace the `tour` array with its `itinerary` string. This is the inverse of `encode_tours`."""
    return tours.withColumn("itinerary", itineraries.decode("tour", alphabet)).drop(
        "tour"
    )


def with_tour_length(
    tours: DataFrame, cities: CityMap | DistanceTable, name: str = "length_micro"
) -> DataFrame:
    """Add each tour's length, using a join for a `DistanceTable` or a shuffle-free UDF for a small `CityMap`.

    Spark would interpret a fold over the legs row by row; one vectorized lookup per batch is much faster.
    """
    if isinstance(cities, DistanceTable):
        return cities.lengths(tours, name)

    @F.arrow_udf("bigint")
    def length(itinerary: pa.Array) -> pa.Array:
        return pa.array(
            tour_arrays.legs(cities.encode(itinerary), cities.matrix).sum(axis=1)
        )

    return tours.withColumn(name, length("itinerary"))


def explode_tour_legs(tours: DataFrame, cities: CityMap | DistanceTable) -> DataFrame:
    """Return `(tour_id, leg, src, dst, dist_micro, total_micro)`, one row per leg with the cumulative distance."""
    if isinstance(cities, DistanceTable):
        return cities.legs(tours)
    n_cities = len(cities.alphabet)
    matrix = F.lit(cities.matrix.ravel())
    tour = F.col("tour")
    leg = F.col("leg")
    totals = F.col("totals")

    def append_running_total(acc: Column, i: Column) -> Column:
        return F.array_append(acc, acc[i] + matrix[tour[i] * n_cities + tour[i + 1]])

    leg_indices = F.lit(list(range(n_cities - 1)))
    return (
        encode_tours(tours, cities.alphabet)
        .select(
            "tour_id",
            "tour",
            F.aggregate(leg_indices, F.expr("array(0L)"), append_running_total).alias(
                "totals"
            ),
        )
        .select("*", F.explode(leg_indices).alias("leg"))
        .select(
            "tour_id",
            "leg",
            tour[leg],
            tour[leg + 1],
            totals[leg + 1] - totals[leg],
            totals[leg + 1],
        )
        .toDF("tour_id", "leg", "src", "dst", "dist_micro", "total_micro")
    )


def rank_tours(scored_tours: DataFrame) -> DataFrame:
    """Add each tour's exact zero-based `rank`, ordered by length and then ID."""
    return with_global_rank(scored_tours, TOUR_RANK_ORDER)


def get_best_tour(scored_tours: DataFrame) -> DataFrame:
    return scored_tours.orderBy(*TOUR_RANK_ORDER).limit(1)


def get_best_routes(tours: DataFrame, cities: CityMap, top: int = 100) -> DataFrame:
    """Return `(rank, tour_id, itinerary, length_micro, copies)` for the `top` shortest distinct routes.

    Identical and reversed itineraries are deduplicated into one route, represented by the tour with the lowest ID.
    """
    routes = (
        tours.withColumn("route", F.least("itinerary", F.reverse("itinerary")))
        .groupBy("route")
        .agg(
            F.min("tour_id").alias("tour_id"),
            F.expr("min_by(itinerary = route, tour_id) AS forwards"),
            F.count("*").alias("copies"),
        )
        .selectExpr(
            "tour_id", "if(forwards, route, reverse(route)) AS itinerary", "copies"
        )
    )
    rank = (F.row_number().over(Window.orderBy(*TOUR_RANK_ORDER)) - 1).alias("rank")
    top_routes = with_tour_length(routes, cities).orderBy(*TOUR_RANK_ORDER).limit(top)
    return top_routes.select(rank, "tour_id", "itinerary", "length_micro", "copies")


def length_quantiles(scored_tours: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Return approximate length percentiles as `(pct, population, length_micro)`.

    They come from a mergeable sketch and are within 0.01% of the exact rank.
    """
    quantiles = F.percentile_approx(
        "length_micro", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        scored_tours.agg(
            F.count("*").alias("population"), quantiles.alias("length_micro")
        )
        .select(
            "population",
            F.inline(F.arrays_zip(F.lit(list(percents)).alias("pct"), "length_micro")),
        )
        .select("pct", "population", "length_micro")
    )


def count_adjacent_cities(tours: DataFrame, alphabet: str, *keys: str) -> DataFrame:
    """Count the tours that visit each pair of cities consecutively, in either direction.

    Returns `(*keys, city_a, city_b, tours)`.
    """
    legs = F.expr(
        f"explode(array({', '.join(f'substr(itinerary, {pos}, 2)' for pos in range(1, len(alphabet)))}))"
    )
    endpoints = [city_index(F.substring("leg", pos, 1), alphabet) for pos in (1, 2)]
    return (
        tours.select(*keys, legs.alias("leg"))
        .groupBy(*keys, "leg")
        .count()
        .groupBy(
            *keys,
            F.least(*endpoints).alias("city_a"),
            F.greatest(*endpoints).alias("city_b"),
        )
        .agg(F.sum("count").alias("tours"))
    )


def compute_road_lengths(
    tours: DataFrame, edges: DataFrame, depots: Sequence[str], alphabet: str = ALPHABET
) -> DataFrame:
    """Return `(tour_id, road_length, missing_legs)`, measuring each leg as the shortest path between its depots."""
    shortest_paths = depot_distances(edges, depots).filter(
        F.col("vertex").isin(*depots)
    )
    lengths = np.zeros((len(depots),) * 2, np.int64)
    missing = np.ones((len(depots),) * 2, np.int64)
    for vertex, distances in shortest_paths.collect():
        lengths[:, depots.index(vertex)] = [distance or 0 for distance in distances]
        missing[:, depots.index(vertex)] = [distance is None for distance in distances]
    totals = with_tour_length(
        with_tour_length(tours, CityMap(alphabet, lengths)),
        CityMap(alphabet, missing),
        "missing",
    )
    return totals.selectExpr(
        "tour_id",
        "if(missing = 0, length_micro, NULL) AS road_length",
        "int(missing) AS missing_legs",
    )
