"""Distance matrices for routing problems defined by stops `(route_id, stop_no, x, y)`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypath.functions.geometry import distance_micro
from tallypath.operators.joins import Lookup
from tallypath.runtime.lineage import cut
from tallypath.runtime.sizing import get_shuffle_partitions

STOPS_PER_LANE = 256


def filter_valid_stops(stops: DataFrame) -> DataFrame:
    """Drop stops with null keys or coordinates and remove duplicates."""
    return stops.select("route_id", "stop_no", "x", "y").dropna().distinct()


def build_initial_tours(stops: DataFrame) -> DataFrame:
    """Build tour 0 of each route from its valid stops in `stop_no` order, as `(route_id, tour_id, tour)`."""
    sorted_stops = F.sort_array(F.collect_list("stop_no")).alias("tour")
    return (
        filter_valid_stops(stops)
        .groupBy("route_id")
        .agg(F.lit(0).alias("tour_id"), sorted_stops)
    )


def build_stop_pairs(stops: DataFrame, stops_per_lane: int | None = None) -> DataFrame:
    """Self-join each route's stops into `(route_id, src, dst, a, b)`, where `a` and `b` are the two stops' rows.

    The join key of a long route is salted with `lane`, so that no single task produces its whole matrix.
    """
    stops, num_partitions = cut(stops), get_shuffle_partitions(stops.sparkSession)
    salt_count = F.least(
        F.ceil(F.count("*") / (stops_per_lane or STOPS_PER_LANE)),
        F.lit(4 * num_partitions),
    ).alias("lanes")
    long_routes = Lookup(
        stops.groupBy("route_id").agg(salt_count).filter("lanes > 1"), "route_id"
    )
    with_salt_count = long_routes.join(
        stops.select("route_id", F.struct("*").alias("stop")), "left"
    ).fillna({"lanes": 1})
    replicated_df = with_salt_count.selectExpr(
        "route_id", "explode(sequence(0, lanes - 1)) AS lane", "stop AS a"
    )
    salted_df = with_salt_count.selectExpr(
        "route_id", "pmod(xxhash64(stop.stop_no), lanes) AS lane", "stop AS b"
    )
    join_keys = ["route_id", "lane"]
    pairs = replicated_df.repartition(num_partitions, *join_keys).join(
        salted_df.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return pairs.selectExpr(
        "route_id", "a.stop_no AS src", "b.stop_no AS dst", "a", "b"
    )


def build_distance_matrices(stops: DataFrame) -> DataFrame:
    """Return each route's full Euclidean distance matrix as `(route_id, src, dst, dist_micro)`."""
    pairs = build_stop_pairs(filter_valid_stops(stops))
    return pairs.select(
        "route_id", "src", "dst", distance_micro("a", "b").alias("dist_micro")
    )
