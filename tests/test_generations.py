"""Tests for the shuffle volume per generation on a large population."""

import random

import pytest

from tallypath.operators.routes import breeding, evolution, runs
from tallypath.operators.routes.cities import CityMap
from tallypath.runtime import sizing
from tests import models
from tests.support import measuring_shuffles, collect_sorted

CITY_COORDS = dict(
    zip(
        "ABCDEFGH",
        [(0, 0), (9, 1), (4, 7), (13, 5), (2, 11), (8, 15), (17, 12), (21, 3)],
    )
)
POPULATION_SIZE = 1_501


@pytest.fixture
def population(table, monkeypatch):
    """Return itineraries with many duplicates, their DataFrame (ranked across several range partitions) and the city map."""
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 400)
    rng = random.Random(4)
    tours = [
        "".join(rng.sample(list(CITY_COORDS), len(CITY_COORDS)))
        for _ in range(POPULATION_SIZE)
    ]
    tours[::5] = [tours[0]] * len(tours[::5])
    city_map = CityMap.of(
        table([(name, *point) for name, point in CITY_COORDS.items()], "cities"),
        "".join(CITY_COORDS),
    )
    return (
        tours,
        table(list(enumerate(tours)), "tour_id bigint, itinerary string"),
        city_map,
    )


def test_mutation_rate_sweep_shuffles_each_generation_once(spark, population):
    tours, tours_df, city_map = population
    with measuring_shuffles(spark) as shuffle_metrics:
        actual = collect_sorted(
            evolution.mutation_rate_sweep(tours_df, city_map, [0, 50], breedings=2)
        )
    for generation in range(3):
        assert actual[generation][:4] == (
            0,
            generation,
            POPULATION_SIZE,
            len(set(tours)),
        )
        tours = models.breed(tours, CITY_COORDS)
    assert shuffle_metrics["rows"] < 1.1 * 2 * 3 * POPULATION_SIZE


def test_crossover_adds_no_shuffle_for_any_parent_percentage(spark, population):
    tours, tours_df, city_map = population
    with measuring_shuffles(spark) as shuffle_metrics:
        actual = collect_sorted(
            evolution.parent_count_sweep(tours_df, city_map, [25, 75], breedings=1)
        )
    for row, parent_pct in zip(actual[1::2], (25, 75), strict=True):
        next_tours = models.breed(tours, CITY_COORDS, parent_pct)
        assert (row[0], row[4], row[6]) == (
            parent_pct,
            len(set(next_tours)),
            min(next_tours, key=lambda t: models.route_length(t, CITY_COORDS)),
        )
    assert shuffle_metrics["rows"] < 1.1 * 2 * 2 * POPULATION_SIZE


def test_evolve_shuffles_each_generation_once(spark, population):
    tours, tours_df, city_map = population
    with measuring_shuffles(spark) as shuffle_metrics:
        actual = collect_sorted(
            evolution.evolve(tours_df, city_map, generations=4, rate_pct=0)
        )
    improvements = []
    for generation in range(4):
        best_length = min(models.route_length(tour, CITY_COORDS) for tour in tours)
        if not improvements or best_length < improvements[-1][1]:
            improvements.append((generation, best_length))
        tours = models.breed(tours, CITY_COORDS)
    assert [row[:2] for row in actual] == improvements
    assert shuffle_metrics["rows"] < 1.1 * 4 * POPULATION_SIZE


def test_evolve_shuffles_duplicate_tours_as_one_row(spark, table, population):
    tours, _, city_map = population
    tours_df = table(
        [(tour_id, tours[tour_id % 3]) for tour_id in range(POPULATION_SIZE)],
        "tour_id bigint, itinerary string",
    )
    with measuring_shuffles(spark) as shuffle_metrics:
        evolution.evolve(tours_df, city_map, generations=4).collect()
    assert shuffle_metrics["rows"] < 1.5 * POPULATION_SIZE


@pytest.mark.parametrize(
    "places", [CITY_COORDS, dict(zip("ABCDEFGH", [(n % 4, n // 4) for n in range(8)]))]
)
def test_run_length_encoded_population_matches_next_generation_in_rank_order(
    table, population, monkeypatch, places
):
    """The symmetric map exercises ties: a tour, its complement and many of its mutations have the same length."""
    monkeypatch.setattr(runs, "MIN_DEALT_PAIRS", 5)
    monkeypatch.setattr(runs, "PAIRS_PER_PIECE", 16)
    _, tours_df, _ = population
    city_map = CityMap.of(
        table([(name, *point) for name, point in places.items()], "cities"),
        "".join(places),
    )
    current_runs = runs.Runs.of(tours_df, city_map)
    for generation, num_parents in enumerate([1_500, None, 334]):
        tours_df = breeding.next_generation(
            tours_df, city_map, 30, -7, generation, num_parents
        ).checkpoint()
        current_runs = current_runs.breed(30, -7, num_parents)
        expected = sorted(
            tours_df.collect(),
            key=lambda row: (models.route_length(row.itinerary, places), row.tour_id),
        )
        actual = [
            (run.rank + offset, run.itinerary)
            for run in current_runs.ranked.collect()
            for offset in range(run.copies)
        ]
        assert actual == [(rank, row.itinerary) for rank, row in enumerate(expected)]
