"""Test the compact encoding that lets itineraries be shuffled in less than one byte per city."""

import random

import numpy as np
import pytest

from tallypath.functions import itineraries
from tallypath.functions.itineraries import ALPHABET
from tallypath.operators.routes.cities import CityMap
from tallypath.operators.routes.evolution import Generation
from tests.support import measuring_shuffles, collect_sorted


@pytest.mark.parametrize(
    "alphabet",
    [ALPHABET, "BA", "zA0", "AbCdE", "A =-", ALPHABET + ALPHABET[:26].lower()],
)
def test_itinerary_encoding_round_trip(table, alphabet):
    tours_df = table([(alphabet,), (alphabet[::-1],)], "itinerary string")
    decoded_df = tours_df.select(
        itineraries.decode_itinerary(
            itineraries.encode_itinerary("itinerary", alphabet), alphabet
        )
    )
    assert collect_sorted(decoded_df) == collect_sorted(tours_df)


def test_ranking_shuffles_encoded_itineraries(spark, table):
    rng, num_cities = random.Random(1), len(ALPHABET)
    tours = [
        (tour_id, "".join(rng.sample(ALPHABET, num_cities))) for tour_id in range(4_000)
    ]
    tours_df = table(tours, "tour_id bigint, itinerary string")
    with measuring_shuffles(spark) as metrics:
        generation = Generation.of(
            tours_df, CityMap(ALPHABET, np.ones((num_cities, num_cities), np.int64))
        )
    assert collect_sorted(generation.ranked.select("rank", "itinerary")) == tours
    assert metrics["bytes"] < (num_cities + 4) * len(tours)
