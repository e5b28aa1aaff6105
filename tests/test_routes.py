"""Compare tour scoring, genetic operators and route search with pure-Python reference models."""

import math
import random
import statistics
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallypath.functions import tour_arrays
from tallypath.functions.itineraries import ALPHABET
from tallypath.jobs import routes as jobs
from tallypath.operators.routes import (
    breeding,
    evolution,
    improving,
    long_routes,
    matrices,
    scoring,
    stops,
)
from tallypath.operators.routes.cities import CityMap, build_distance_matrix
from tallypath.operators.routes.evolution import Generation
from tallypath.runtime import sizing
from tallypath.sources import route_files
from tests import models
from tests.support import collect_sorted, write_files

TOURS_SCHEMA = "tour_id bigint, itinerary string"
FIVE_CITY_COORDS = {"A": (0, 0), "B": (3, 0), "C": (3, 4), "D": (0, 4), "E": (6, 0)}
EIGHT_TOURS = "ABCDE ACEBD BEDCA BACDE EDCBA AECBD ABDEC CAEDB".split()

_random = random.Random(1)
CITY_COORDS = {
    city: (_random.randrange(100), _random.randrange(100)) for city in ALPHABET
} | {"Y": (5, 5), "Z": (5, 5)}


def make_random_tours(count, seed=0):
    rng = random.Random(seed)
    return ["".join(rng.sample(ALPHABET, 36)) for _ in range(count)]


def with_copies(count):
    """Return random tours where every third is the same route, forward or reversed, so that many lengths tie."""
    tours = make_random_tours(count)
    return [
        tours[0][:: 1 if n % 2 else -1] if n % 3 == 0 else tour
        for n, tour in enumerate(tours)
    ]


@pytest.fixture(scope="module")
def city_map(table):
    return lambda coords: CityMap.of(
        table([(name, *xy) for name, xy in coords.items()], "cities"), "".join(coords)
    )


@pytest.fixture(scope="module")
def cities(city_map):
    return city_map(CITY_COORDS)


@pytest.fixture
def population(table):
    return lambda tours: table(list(enumerate(tours)), TOURS_SCHEMA)


@pytest.fixture
def many_slices(monkeypatch):
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 40)


def collect_itineraries(tours_df):
    return [
        itinerary
        for _, itinerary in collect_sorted(tours_df.select("tour_id", "itinerary"))
    ]


def test_ranking_uses_open_path_length_and_breaks_ties_by_id(population, city_map):
    ranked_df, _ = breeding.rank_population(
        population(EIGHT_TOURS), city_map(FIVE_CITY_COORDS)
    )
    lengths = [
        17211103,
        18000000,
        18211103,
        18211103,
        17211103,
        20000000,
        20211103,
        23211103,
    ]
    assert [row[2:] for row in collect_sorted(ranked_df)] == list(
        zip(lengths, [0, 2, 3, 4, 1, 5, 6, 7])
    )


def test_distance_matrix_matches_city_map(table, cities):
    actual = collect_sorted(
        build_distance_matrix(
            table([(name, *xy) for name, xy in CITY_COORDS.items()], "cities")
        )
    )
    assert actual == [(a, b, cities.matrix[a, b]) for a in range(36) for b in range(36)]


def test_greedy_crossover_all_branches(table, city_map):
    cases = [
        "ABCDE ACEBD ABCDE EDCBA",
        "BACDE BEDCA BACDE DECBA",
        "BEDCA BACDE BEDCA DABCE",
    ]
    cases = [
        case.split()
        for case in [*cases, "AECBD CEDAB ABCED EDCAB", "ABDCE CDBEA ABEDC EDABC"]
    ]
    pairs_df = table(
        [(n, *case[:2]) for n, case in enumerate(cases)],
        "pair_id bigint, p1 string, p2 string",
    )
    children = collect_sorted(
        breeding.greedy_crossover(pairs_df, city_map(FIVE_CITY_COORDS))
    )
    assert children == list(enumerate(child for case in cases for child in case[2:]))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.sampled_from([0, 1, 2, 10**9])),
        min_size=2,
        max_size=8,
    ),
    st.randoms(),
)
def test_array_helpers_match_reference_with_tied_distances(points, rng):
    coords = dict(zip(ALPHABET, points))
    cities = CityMap(
        "".join(coords),
        np.array([[models.scaled_distance(a, b) for b in points] for a in points]),
    )
    tours = np.array(
        [rng.sample(range(len(points)), len(points)) for _ in range(4)], np.uint8
    )
    itineraries = cities.decode(tours).to_pylist()
    children = cities.decode(
        tour_arrays.crossover(tours, tours[::-1], cities.matrix)
    ).to_pylist()
    assert children == [
        models.crossover(a, b, coords) for a, b in zip(itineraries, itineraries[::-1])
    ]
    optimized, moves = tour_arrays.steepest_two_opt(tours, cities.matrix)
    assert list(zip(cities.decode(optimized).to_pylist(), moves)) == [
        models.two_opt(tour, coords) for tour in itineraries
    ]


def test_swap_mutation_changes_about_five_percent_regardless_of_partitioning(
    population,
):
    tours = with_copies(4000)
    mutated = collect_itineraries(breeding.swap_mutation(population(tours), "tour_id"))
    differences = [
        sum(a != b for a, b in zip(before, after))
        for before, after in zip(tours, mutated)
    ]
    assert set(differences) == {0, 2}
    assert all(sorted(tour) == sorted(ALPHABET) for tour in mutated)
    expected = 4000 * 0.05 * 35 / 36
    assert differences.count(2) == pytest.approx(expected, abs=4 * math.sqrt(expected))
    assert (
        collect_itineraries(
            breeding.swap_mutation(population(tours).repartition(7), "tour_id")
        )
        == mutated
    )


@pytest.mark.parametrize("size", [0, 3, 203])
def test_next_generation_matches_reference(population, cities, many_partitions, size):
    actual = collect_sorted(
        breeding.next_generation(population(with_copies(size)), cities)
    )
    expected = models.breed(with_copies(size), CITY_COORDS)
    assert [row[:3] for row in actual] == [
        (n, n >= size - size // 4 * 2, tour) for n, tour in enumerate(expected)
    ]
    assert all(is_child or before == after for _, is_child, before, after in actual)


def test_breed_matches_next_generation(population, cities, many_slices):
    tours = with_copies(331)
    current = Generation.of(population(tours), cities)
    for generation in range(3):
        tours = collect_itineraries(
            breeding.next_generation(
                population(tours), cities, 60, -7, generation, parents=200
            )
        )
        current = current.breed([60], seed=-7, parents=[200])
        assert collect_itineraries(current.ranked) == tours


def test_multiple_generations_match_reference(population, cities, many_slices):
    tours = with_copies(331)
    current = Generation.of(population(tours), cities)
    for _ in range(5):
        tours = models.breed(tours, CITY_COORDS)
        current = current.breed([0], seed=1)
        assert current.bests[0].itinerary == min(
            tours, key=lambda tour: models.route_length(tour, CITY_COORDS)
        )
    assert collect_itineraries(current.ranked) == tours


@pytest.mark.parametrize("parents", [-2, 3, 10])
def test_rejects_invalid_parent_count(parents):
    with pytest.raises(ValueError, match="must be even"):
        breeding.get_parent_count(9, parents)


def test_partitions_stay_balanced_when_duplicates_dominate(
    population, cities, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 500)
    tours = with_copies(3000)
    tours[::2] = ["".join(models.nearest_neighbour_tour(CITY_COORDS, "A"))] * 1500
    current = Generation.of(population(tours), cities)
    for _ in range(4):
        current = current.breed([5], seed=1)
        partition_sizes = [
            row[1]
            for row in current.ranked.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 3000
        assert max(partition_sizes) < 750


def test_evolve_from_files(spark, tmp_path):
    records = "name x y\n" + "".join(
        f"{name}\t{x}  {y}\n" for name, (x, y) in reversed(FIVE_CITY_COORDS.items())
    )
    write_files(
        tmp_path,
        {"tours.txt": "AABCD " + "\n".join(EIGHT_TOURS), "cities.txt": records},
    )
    paths = [f"{tmp_path}/{name}" for name in ("tours.txt", "cities.txt", "bad")]
    history_df = jobs.evolve_from_files(
        spark, *paths, generations=5, rate_pct=0, alphabet="ABCDE"
    )
    assert collect_sorted(history_df) == [
        (0, 17211103, "ABCDE"),
        (1, 16211103, "ABEDC"),
        (2, 16000000, "EABCD"),
    ]
    assert collect_sorted(spark.read.parquet(paths[2])) == [
        (0, "AABCD", "repeated_city")
    ]


def test_evolve_is_within_30_percent_of_best_nearest_neighbour_tour(population, cities):
    history = collect_sorted(
        evolution.evolve(population(make_random_tours(400)), cities, generations=30)
    )
    assert all(
        length == models.route_length(tour, CITY_COORDS) and set(tour) == set(ALPHABET)
        for _, length, tour in history
    )
    assert history[-1][1] <= 1.3 * min(
        models.route_length(
            models.nearest_neighbour_tour(CITY_COORDS, city), CITY_COORDS
        )
        for city in CITY_COORDS
    )


@pytest.mark.parametrize(
    "records",
    ["A 0 0", "A 0 0\nA 1 1", "A 0 0\nB 1 x", "A 0 0\nB 1 1\nB 1 1", "A 0 0\nb 1 1"],
)
def test_city_map_requires_each_city_exactly_once(spark, tmp_path, records):
    with pytest.raises(ValueError, match="exactly once"):
        CityMap.of(
            route_files.read_cities(
                spark, write_files(tmp_path, {"cities.txt": records})
            ),
            "AB",
        )


def test_load_tours_preserves_file_order_and_reports_validation_errors(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"2.txt": "CBA", "1.txt": " ABC\tAB\r\n\nAB𝐂 abc AAB"}
    )
    assert collect_sorted(
        jobs.load_tours(spark, input_dir, f"{tmp_path}/good", f"{tmp_path}/bad", "ABC")
    ) == [
        (0, "ABC", "ok", [0, 1, 2]),
        (1, "AB", "bad_length", None),
        (2, "AB𝐂", "bad_city", None),
        (3, "abc", "bad_city", None),
        (4, "AAB", "repeated_city", None),
        (5, "CBA", "ok", [2, 1, 0]),
    ]
    assert collect_sorted(
        scoring.decode_tours(spark.read.parquet(f"{tmp_path}/good"), "ABC")
    ) == [(0, "ABC"), (5, "CBA")]


def test_resumed_run_matches_uninterrupted_run(
    spark, population, cities, tmp_path, many_partitions
):
    def make_job(name):
        return jobs.ResumableEvolution(
            spark, f"{tmp_path}/{name}", cities, rate_pct=50, seed=3
        )

    expected_df = make_job("unbroken").run(
        population(with_copies(50)), until_generation=4
    )
    make_job("stopped").run(population(with_copies(50)), until_generation=2)
    # Simulate a partially written version left behind by a crash.
    write_files(
        tmp_path, {"stopped/v000000000003-full-crashed/part-0.parquet": "cut off"}
    )
    assert collect_sorted(
        make_job("stopped").run(population([]), until_generation=4)
    ) == collect_sorted(expected_df)
    make_job("stopped").export(f"{tmp_path}/text")
    assert collect_itineraries(
        route_files.read_tours(spark, f"{tmp_path}/text")
    ) == collect_itineraries(expected_df)
    with pytest.raises(ValueError, match="another map or rate or seed"):
        jobs.ResumableEvolution(
            spark, f"{tmp_path}/stopped", cities, rate_pct=50, seed=4
        )


def test_resumed_run_preserves_parent_count(spark, population, cities, tmp_path):
    tours_df = population(with_copies(30))
    expected_df = breeding.next_generation(
        breeding.next_generation(tours_df, cities, 0, parents=6), cities, 0, parents=6
    )
    for generation in (1, 2):
        actual_df = jobs.ResumableEvolution(
            spark, str(tmp_path), cities, rate_pct=0, parents=6
        ).run(tours_df, generation)
    assert collect_itineraries(actual_df) == collect_itineraries(expected_df)
    with pytest.raises(ValueError, match="or parents"):
        jobs.ResumableEvolution(spark, str(tmp_path), cities, rate_pct=0, parents=8)


def test_mutation_rate_sweep(population, cities, many_slices):
    tours = with_copies(70)
    report = collect_sorted(
        evolution.mutation_rate_sweep(population(tours), cities, [0, 100], breedings=3)
    )
    for generation in range(4):
        lengths = [models.route_length(tour, CITY_COORDS) for tour in tours]
        expected = (
            0,
            generation,
            70,
            len(set(tours)),
            min(lengths),
            pytest.approx(statistics.mean(lengths)),
        )
        assert report[generation] == expected
        tours = models.breed(tours, CITY_COORDS)
    assert report[4][1:] == report[0][1:]
    assert report[7][3] > report[3][3]


def test_island_evolution_migrates_best_tours_and_skips_empty_islands(
    table, cities, many_slices
):
    islands = {
        0: with_copies(61),
        2: make_random_tours(1, seed=1),
        3: make_random_tours(30, seed=2),
    }
    rows = [
        (4 * n + island - 8, tour)
        for island, tours in islands.items()
        for n, tour in enumerate(tours)
    ]
    actual_df = evolution.island_evolution(
        table(rows, TOURS_SCHEMA), cities, islands=4, breedings=5, migrate_every=2
    )
    assert collect_sorted(actual_df) == models.best_tours_per_island(
        islands, CITY_COORDS, breedings=5, migrate_every=2
    )


def test_polish_tours_matches_steepest_two_opt_and_is_idempotent(population, cities):
    tours = with_copies(5)
    optimized_df = improving.polish_tours(population(tours), cities)
    for tour, (_, itinerary, length, moves, savings) in zip(
        tours, collect_sorted(optimized_df), strict=True
    ):
        assert (itinerary, moves) == models.two_opt(tour, CITY_COORDS)
        assert (length, length + savings) == (
            models.route_length(itinerary, CITY_COORDS),
            models.route_length(tour, CITY_COORDS),
        )
    assert {
        row.moves for row in improving.polish_tours(optimized_df, cities).collect()
    } == {0}


def test_length_quantiles_are_within_rank_tolerance(population, cities):
    tours = with_copies(1000)
    lengths = sorted(models.route_length(tour, CITY_COORDS) for tour in tours)
    actual = collect_sorted(
        scoring.length_quantiles(
            scoring.with_tour_length(population(tours), cities), [1, 50, 99]
        )
    )
    assert [row[:2] for row in actual] == [(1, 1000), (50, 1000), (99, 1000)]
    assert all(
        length in lengths[10 * pct - 2 : 10 * pct + 1] for pct, _, length in actual
    )


@pytest.mark.parametrize("copies_of_best", [0, 133])
def test_sampled_seed_tours_are_new_diverse_and_shorter_than_input(
    population, cities, copies_of_best
):
    tours = make_random_tours(400 - copies_of_best)
    tours += [
        min(tours, key=lambda tour: models.route_length(tour, CITY_COORDS))
    ] * copies_of_best
    sampled = collect_sorted(improving.sample_seed_tours(population(tours), cities))
    assert [row[0] for row in sampled] == list(range(400))
    assert all(
        set(tour) == set(ALPHABET) and length == models.route_length(tour, CITY_COORDS)
        for _, tour, length in sampled
    )
    assert len({row[1] for row in sampled} - set(tours)) >= 360
    best_decile = sorted(models.route_length(tour, CITY_COORDS) for tour in tours)[:40]
    assert statistics.mean(row[2] for row in sampled) < statistics.mean(best_decile)
    assert (
        collect_sorted(
            improving.sample_seed_tours(population(tours).repartition(5), cities)
        )
        == sampled
    )


@pytest.fixture(scope="module")
def problems(table):
    """Return stops with ID gaps, ties, duplicates and null coordinates, plus each route's valid stop coordinates."""
    rng = random.Random(2)
    route_specs = [
        (size, max_coord)
        for size in (1, 2, 3, 7, 8, 9, 9, 14, 45)
        for max_coord in (2, 80_000)
    ] + [(5, 2**31 - 1)]
    route_coords = [
        {
            3 * stop
            - 4: (
                rng.randint(-max_coord, max_coord),
                rng.randint(-max_coord, max_coord),
            )
            for stop in range(size)
        }
        for size, max_coord in route_specs
    ]
    rows = [
        (route_id, stop, *xy, None)
        for route_id, coords in enumerate(route_coords)
        for stop, xy in coords.items()
    ]
    rows += [*rows[::5], (3, -9, None, 1, None), (99, 0, 1, None, None)]
    return table(rng.sample(rows, len(rows)), "route_stops"), route_coords


@pytest.fixture(params=["within tasks", "across tasks"])
def any_task_size(request, monkeypatch):
    if request.param == "across tasks":
        monkeypatch.setattr(stops, "MAX_STOPS_PER_TASK", 13)
        monkeypatch.setattr(long_routes, "STOPS_PER_BLOCK", 15)


def test_nearest_neighbour_routes(problems, any_task_size):
    stops_df, route_coords = problems
    routes = [
        models.nearest_neighbour_tour(coords, min(coords)) for coords in route_coords
    ]
    expected = [
        (n, route, models.route_length(route, route_coords[n]))
        for n, route in enumerate(routes)
    ]
    assert collect_sorted(stops.nearest_neighbour_routes(stops_df)) == expected


def test_route_lower_bounds_equal_mst_weight(problems, any_task_size):
    stops_df, route_coords = problems
    expected = [
        (
            n,
            len(coords),
            models.route_length(sorted(coords), coords),
            models.mst_weight(coords),
        )
        for n, coords in enumerate(route_coords)
    ]
    assert collect_sorted(stops.route_lower_bounds(stops_df)) == expected


def test_search_routes_meets_quality_guarantees(problems, any_task_size):
    stops_df, route_coords = problems
    for coords, (_, size, visits, length) in zip(
        route_coords, collect_sorted(stops.search_routes(stops_df)), strict=True
    ):
        assert (size, sorted(visits), length) == (
            len(coords),
            sorted(coords),
            models.route_length(visits, coords),
        )
        if size <= 8:
            assert length == min(
                models.route_length(order, coords) for order in permutations(coords)
            )
        assert length <= 2 * models.mst_weight(coords)
        assert length <= models.route_length(
            models.nearest_neighbour_tour(coords, min(coords)), coords
        )
        assert all(
            models.route_length(neighbour, coords) >= length
            for neighbour in models.two_opt_neighbours(visits)
        )


def test_duplicate_stops_do_not_count_towards_route_size(spark, data_root):
    stops_df = spark.read.parquet(f"{data_root}/sf0.01/route_stops.parquet").filter(
        "route_id IN (116, 125)"
    )
    duplicated_df = stops_df.selectExpr("*", "explode(sequence(0, 5000))")
    assert [row[::3] for row in collect_sorted(stops.search_routes(duplicated_df))] == [
        (116, 334_909_479),
        (125, 4_209_519_025),
    ]


def test_distributed_spanning_tree_order_is_within_twice_mst_weight(problems):
    stops_df, route_coords = problems
    ordered_df = long_routes.collect_visits(
        long_routes.order_by_spanning_tree(matrices.filter_valid_stops(stops_df))
    )
    for coords, (_, _, length, visits) in zip(
        route_coords, collect_sorted(ordered_df), strict=True
    ):
        assert sorted(visits) == sorted(coords)
        assert (
            length
            == models.route_length(visits, coords)
            <= 2 * models.mst_weight(coords)
        )


def test_block_pruning_keeps_all_improving_two_opt_moves(table, monkeypatch):
    monkeypatch.setattr(long_routes, "STOPS_PER_BLOCK", 5)
    rng = random.Random(3)
    coords = {
        stop: (rng.randint(-4000, 4000), rng.randint(-500, 500)) for stop in range(400)
    }
    visits = models.nearest_neighbour_tour(coords, 0)
    route_df = table(
        [(0, stop, *coords[stop], position) for position, stop in enumerate(visits)],
        long_routes._ROUTE_SCHEMA,
    )
    block_pairs = (
        long_routes._find_candidate_block_pairs(route_df)
        .select("a.rows.position", "b.rows.position")
        .collect()
    )
    candidate_moves = {
        (min(i, j), max(i, j)) for a, b in block_pairs for i in a for j in b
    }

    def leg_length(start, end):
        return (
            models.scaled_distance(coords[visits[start]], coords[visits[end]])
            if start >= 0 and end < len(visits)
            else 0
        )

    all_moves = list(combinations(range(-1, len(visits)), 2))
    improving_moves = {
        (a, b)
        for a, b in all_moves
        if leg_length(a, a + 1) + leg_length(b, b + 1)
        > leg_length(a, b) + leg_length(a + 1, b + 1)
    }
    assert improving_moves and improving_moves <= candidate_moves
    assert len(candidate_moves) < len(all_moves) / 2


def test_distance_matrices_are_complete_for_long_routes(problems, monkeypatch):
    monkeypatch.setattr(matrices, "STOPS_PER_LANE", 4)
    stops_df, route_coords = problems
    expected = [
        (n, a, b, models.scaled_distance(coords[a], coords[b]))
        for n, coords in enumerate(route_coords)
        for a in coords
        for b in coords
    ]
    assert collect_sorted(matrices.build_distance_matrices(stops_df)) == expected
