"""Tests for join-based scoring of tours with any number of cities, checked against plain Python."""

import math
import random
from itertools import accumulate, pairwise

import pytest
from pyspark.errors import SparkRuntimeException

from tallypath.operators.routes import matrices, scoring
from tallypath.operators.routes.cities import build_distance_matrix
from tallypath.operators.routes.distance_tables import (
    DistanceTable,
    filter_complete_tours,
)
from tallypath.plans import routes as queries
from tallypath.sources.tables import read_table
from tests.support import get_executed_plan, collect_sorted

TOURS = "tour_id bigint, tour array<int>"
CELLS = "src int, dst int, dist_micro bigint"
NUM_CITIES = 1000


@pytest.fixture(scope="module")
def large_map(table, tmp_path_factory):
    """Return the coordinates of 1,000 cities and the path to their stored pairwise distance table."""
    rng = random.Random(1)
    path = str(tmp_path_factory.mktemp("map") / "distances")
    coords = [
        (rng.randrange(100_000), rng.randrange(100_000)) for _ in range(NUM_CITIES)
    ]
    stops = table(
        [(0, city, *point, None) for city, point in enumerate(coords)], "route_stops"
    )
    DistanceTable(matrices.build_distance_matrices(stops).drop("route_id")).write(
        path, buckets=5
    )
    return coords, path


def test_scores_mostly_duplicate_tours_on_large_map(
    spark, table, large_map, no_broadcast
):
    coords, path = large_map
    tours = [
        random.Random(max(seed, 5)).sample(range(NUM_CITIES), NUM_CITIES)
        for seed in range(10)
    ]
    leg_lengths = [
        [int(math.dist(coords[a], coords[b]) * 1e6 + 0.5) for a, b in pairwise(tour)]
        for tour in tours
    ]
    tours_df = table(list(enumerate(tours)), TOURS)
    distance_table = DistanceTable.read(spark, path)
    assert collect_sorted(scoring.with_tour_length(tours_df, distance_table)) == [
        (n, tours[n], sum(leg_lengths[n])) for n in range(10)
    ]
    assert collect_sorted(scoring.explode_tour_legs(tours_df, distance_table)) == [
        (n, leg, *endpoints, length, total)
        for n in range(10)
        for leg, (endpoints, length, total) in enumerate(
            zip(pairwise(tours[n]), leg_lengths[n], accumulate(leg_lengths[n]))
        )
    ]


def test_stored_distances_are_not_shuffled(spark, table, large_map, no_broadcast):
    used_distances_df = DistanceTable.read(spark, large_map[1]).used_by(
        table([(0, list(range(NUM_CITIES)))], TOURS)
    )
    assert len(used_distances_df.collect()) == NUM_CITIES - 1
    assert set(get_executed_plan(used_distances_df)[1]) == {NUM_CITIES - 1}


def test_join_based_lengths_match_small_map_lengths(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    distance_table = DistanceTable(
        build_distance_matrix(read_table(spark, data_dir, "cities"))
    )
    scored_df = scoring.with_tour_length(
        queries.encode_tours(spark, data_dir), distance_table
    )
    assert collect_sorted(scored_df.drop("tour")) == collect_sorted(
        queries.tour_lengths(spark, data_dir).drop("itinerary")
    )


def test_per_route_lengths_match_solver_lengths(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    routes_df = queries.nearest_neighbour_routes(spark, data_dir).selectExpr(
        "*", "0 AS tour_id", "visits AS tour"
    )
    distance_table = DistanceTable(
        queries.distance_matrices(spark, data_dir), ["route_id"]
    )
    rows = scoring.with_tour_length(routes_df, distance_table, "joined").collect()
    assert rows and all(row.joined == row.length_micro for row in rows)


def test_short_tours_and_asymmetric_or_missing_distances(table):
    distance_table = DistanceTable(table([(0, 1, 5), (0, 1, 4), (1, 0, 9)], CELLS))
    tours_df = table(list(enumerate([None, [], [7], [0, 1], [1, 0, 1]])), TOURS)
    assert [row[2] for row in collect_sorted(distance_table.lengths(tours_df))] == [
        0,
        0,
        0,
        4,
        13,
    ]
    assert distance_table.legs(table([], TOURS)).collect() == []
    with pytest.raises(
        SparkRuntimeException, match="no distance from city 1 to city 2"
    ):
        distance_table.lengths(table([(0, [0, 1, 2])], TOURS)).collect()


def test_complete_tours_are_permutations(table):
    tours = [
        [2, 0, 1],
        [0, 1],
        [0, 1, 1],
        [0, 1, 3],
        [0, 1, None],
        [],
        None,
        [0, 1, 2, 3],
    ]
    assert collect_sorted(
        filter_complete_tours(table(list(enumerate(tours)), TOURS), 3)
    ) == [(0, [2, 0, 1])]
