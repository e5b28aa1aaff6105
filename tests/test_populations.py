"""Test the genetic algorithm for tours of any size against the pure-Python and itinerary-based implementations."""

import random
from collections import defaultdict

import pytest
from pyspark.errors import PythonException, SparkRuntimeException

from tallypath.operators.routes import breeding, populations, scoring
from tallypath.operators.routes.cities import build_distance_matrix
from tallypath.operators.routes.distance_tables import DistanceTable, CoordinateTable
from tallypath.plans import routes as queries
from tallypath.runtime.lineage import materialize
from tallypath.sources.tables import read_table
from tests import models
from tests.support import counting_shuffles, collect_sorted

TOURS = "map_id int, tour_id bigint, tour array<int>"
PLACES = "map_id int, city int, x int, y int"
SQUARE = [
    (0, 0, 0, 0),
    (0, 1, 0, 3),
    (0, 2, 4, 3),
    (0, 3, 4, 0),
    (0, 3, 4, 0),
    (0, 4, None, 1),
]


def test_evolution_matches_python_reference_for_1_to_1000_cities(table, no_broadcast):
    rng = random.Random(5)
    city_rows = []
    tours = []
    expected = []
    for map_id, (num_cities, population_size) in enumerate(
        [(1000, 8), (7, 13), (7, 4), (2, 5), (1, 4), (30, 3)]
    ):
        # The reference implementation uses one character per city. The city IDs are non-contiguous.
        positions = {
            chr(3 * city + 1): (rng.randrange(50), rng.randrange(50))
            for city in range(num_cities)
        }
        population = [
            "".join(rng.sample(list(positions), num_cities))
            for _ in range(population_size)
        ]
        city_rows += [
            (map_id, ord(city), *position) for city, position in positions.items()
        ]
        tours += [
            (map_id, tour_id, list(map(ord, tour)))
            for tour_id, tour in enumerate(population)
        ]
        for generation in range(3):
            best = min(
                population, key=lambda tour: models.route_length(tour, positions)
            )
            if not generation or models.route_length(best, positions) < expected[-1][2]:
                expected.append(
                    (
                        map_id,
                        generation,
                        models.route_length(best, positions),
                        list(map(ord, best)),
                    )
                )
            population = models.breed(population, positions)
    tours_df = table([*tours, (1, 20, None), (1, 21, [])], TOURS)
    log_df = populations.evolve(
        tours_df,
        CoordinateTable(table(city_rows, PLACES), ["map_id"]),
        generations=3,
        rate_pct=0,
    )
    assert collect_sorted(log_df) == expected and len(expected) > 6


def test_mutated_generation_matches_itinerary_implementation(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    distance_table = DistanceTable(
        materialize(build_distance_matrix(read_table(spark, data_dir, "cities")))
    )
    population_df = materialize(
        populations.scored(queries.encode_tours(spark, data_dir), distance_table)
    )
    next_generation_df = scoring.decode_tours(
        populations.breed(population_df, distance_table, rate_pct=40)
    )
    expected_df = breeding.next_generation(
        queries.load_population(spark, data_dir),
        queries.load_city_map(spark, data_dir),
        40,
    )
    assert collect_sorted(
        next_generation_df.select("tour_id", "itinerary")
    ) == collect_sorted(expected_df.select("tour_id", "itinerary"))


def test_initial_population_includes_seed_tour_and_is_deterministic(table):
    seed_tour_df = table([(0, 0, list(range(20, 0, -1)))], TOURS)
    tours = [
        tour
        for _, _, tour in collect_sorted(
            populations.generate_initial_population(seed_tour_df, 5, ["map_id"])
        )
    ]
    assert tours[0] == list(range(20, 0, -1)) and len(set(map(tuple, tours))) == 5
    assert all(sorted(tour) == list(range(1, 21)) for tour in tours)
    assert [
        row[2]
        for row in collect_sorted(
            populations.generate_initial_population(
                seed_tour_df.repartition(3), 5, ["map_id"]
            )
        )
    ] == tours


def test_empty_population_missing_coordinates_and_mismatched_parents(table):
    coordinates = CoordinateTable(table(SQUARE, PLACES), ["map_id"])
    assert (
        populations.evolve(table([], TOURS), coordinates, generations=2).collect() == []
    )
    with pytest.raises(SparkRuntimeException, match="City 4 has no position"):
        populations.scored(table([(0, 0, [0, 4])], TOURS), coordinates).collect()
    mismatched_df = materialize(
        populations.scored(
            table([(0, 0, [0, 1, 2]), (0, 1, [0, 1, 2, 3])], TOURS), coordinates
        )
    )
    with pytest.raises(PythonException, match="must visit the same cities"):
        populations.breed(mismatched_df, coordinates, parent_pct=100)


def test_single_map_needs_no_key_columns(table):
    coordinates = CoordinateTable(table(SQUARE, PLACES).drop("map_id"))
    tours_df = populations.generate_initial_population(
        table([([0, 2, 1, 3],)], "tour array<int>"), size=40
    )
    assert (
        collect_sorted(populations.evolve(tours_df, coordinates, generations=2))[-1][1]
        == 10_000_000
    )


def test_route_evolution_logs_complete_routes_of_decreasing_length(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    positions = defaultdict(dict)
    logs = defaultdict(list)
    for stop in (
        read_table(spark, data_dir, "route_stops").dropna(subset=["x", "y"]).collect()
    ):
        positions[stop.route_id][stop.stop_no] = stop.x, stop.y
    for route_id, _, length, tour in collect_sorted(
        queries.route_evolution(spark, data_dir)
    ):
        assert sorted(tour) == sorted(
            positions[route_id]
        ) and length == models.route_length(tour, positions[route_id])
        logs[route_id].append(length)
    baseline_lengths = {
        route_id: models.route_length(sorted(stops), stops)
        for route_id, stops in positions.items()
    }
    assert logs.keys() == baseline_lengths.keys()
    assert all(
        log == sorted(set(log), reverse=True) and log[0] <= baseline_lengths[route_id]
        for route_id, log in logs.items()
    )
    assert sum(log[-1] for log in logs.values()) < 0.75 * sum(
        log[0] for log in logs.values()
    )


def test_small_population_path_matches_distributed_path_without_per_generation_shuffle(
    spark, table, monkeypatch
):
    rng = random.Random(8)
    city_counts = [1, 2, 6, 6, 9, 40]
    city_rows = [
        (map_id, 2 * n, rng.randrange(9), rng.randrange(9))
        for map_id, size in enumerate(city_counts)
        for n in range(size)
    ]
    seed_tours_df = table(
        [
            (map_id, 0, list(range(0, 2 * size, 2)))
            for map_id, size in enumerate(city_counts)
        ],
        TOURS,
    )
    tours_df = materialize(
        populations.generate_initial_population(seed_tours_df, 11, ["map_id"])
    )
    coordinates = CoordinateTable(table(city_rows, PLACES), ["map_id"])
    with counting_shuffles(spark) as shuffle_count:
        small_path_log = collect_sorted(
            populations.evolve(tours_df, coordinates, generations=30, rate_pct=60)
        )
    assert shuffle_count[0] < 15
    # Lower the threshold so that only the first two maps use the small-population path.
    monkeypatch.setattr(populations, "MAX_SMALL_POPULATION", 70)
    mixed_path_log = collect_sorted(
        populations.evolve(tours_df, coordinates, generations=4, rate_pct=60)
    )
    assert (
        mixed_path_log == [row for row in small_path_log if row[1] < 4]
        and len(mixed_path_log) > len(city_counts) + 3
    )
