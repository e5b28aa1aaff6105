"""Tests for populations in which distinct tours tie on length, so their duplicates interleave in the ranking."""

import random

import pytest

from tallypath.operators.routes import breeding, evolution, runs
from tallypath.operators.routes.cities import CityMap
from tallypath.runtime import sizing
from tests import models
from tests.support import measuring_shuffles

CITY_COORDS = dict(
    zip(
        "ABCDEFGH",
        [(0, 0), (9, 1), (4, 7), (13, 5), (2, 11), (8, 15), (17, 12), (21, 3)],
    )
)
TOURS_SCHEMA = "tour_id bigint, itinerary string"
POPULATION_SIZE = 3_001


@pytest.fixture
def cities(table):
    return CityMap.of(
        table([(name, *coords) for name, coords in CITY_COORDS.items()], "cities"),
        "".join(CITY_COORDS),
    )


def make_tours_with_reverses(table, routes):
    """Build a population by sampling with replacement from the routes and their reverses."""
    tours = random.Random(2).choices(
        [*routes, *(route[::-1] for route in routes)], k=POPULATION_SIZE
    )
    return table(list(enumerate(tours)), TOURS_SCHEMA)


def test_evolve_shuffles_route_and_its_reverse_as_one_row(spark, table, cities):
    population_df = make_tours_with_reverses(table, ["ABDHGFEC"])
    with measuring_shuffles(spark) as shuffle_metrics:
        evolution.evolve(population_df, cities, generations=3).collect()
    assert shuffle_metrics["rows"] < 1.1 * POPULATION_SIZE


def test_steady_breeding_ranks_top_tours_same_as_next_generation(
    table, cities, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 700)
    monkeypatch.setattr(runs, "PAIRS_PER_PIECE", 100)
    population_df = make_tours_with_reverses(
        table, ["ABDHGFEC", "ACBDEFGH", "HBGADFCE"]
    )
    current_runs = runs.Runs.of(population_df, cities)
    for generation in range(3):
        population_df = breeding.next_generation(
            population_df, cities, 30, 5, generation
        ).checkpoint()
        current_runs = current_runs.breed(30, 5, steady=True)
        expected = sorted(
            population_df.collect(),
            key=lambda row: (
                models.route_length(row.itinerary, CITY_COORDS),
                row.tour_id,
            ),
        )
        actual = [
            (run.rank + offset, run.itinerary)
            for run in current_runs.ranked.collect()
            for offset in range(run.copies)
        ]
        assert (
            current_runs.size
            == POPULATION_SIZE
            > current_runs.n_ranked
            >= POPULATION_SIZE - breeding.get_parent_count(POPULATION_SIZE)
        )
        assert actual == [
            (rank, row.itinerary)
            for rank, row in enumerate(expected[: current_runs.n_ranked])
        ]
    with pytest.raises(ValueError, match="cannot change"):
        current_runs.breed(30, 5, parents=0)
