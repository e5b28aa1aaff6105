"""Tour optimization without crossover: 2-opt local search and sampling new populations from elite edge frequencies."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypath.functions import tour_arrays
from tallypath.operators.ordering import top_n_condition
from tallypath.operators.routes.breeding import DEFAULT_SEED, score_population
from tallypath.operators.routes.cities import CityMap
from tallypath.operators.routes.scoring import TOUR_RANK_ORDER, count_adjacent_cities
from tallypath.runtime.sizing import choose_partition_count

# Small enough for the search's working arrays to fit in the CPU cache.
TOURS_PER_SEARCH = 2_048
ELITE_FRACTION_DENOMINATOR = 10
PRIOR_COUNT = 4


def polish_tours(tours: DataFrame, cities: CityMap) -> DataFrame:
    """Apply steepest-descent 2-opt to each tour without a shuffle.

    Returns `(tour_id, itinerary, length_micro, moves, saved_micro)`.
    """

    def optimize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TOURS_PER_SEARCH):
                chunk = batch.slice(start, TOURS_PER_SEARCH)
                original = cities.encode(chunk["itinerary"])
                optimized, move_counts = tour_arrays.steepest_two_opt(
                    original, cities.matrix
                )
                old_lengths, new_lengths = (
                    tour_arrays.legs(t, cities.matrix).sum(axis=1)
                    for t in (original, optimized)
                )
                yield pa.record_batch(
                    {
                        "tour_id": chunk["tour_id"],
                        "itinerary": cities.decode(optimized),
                        "length_micro": new_lengths,
                        "moves": move_counts,
                        "saved_micro": old_lengths - new_lengths,
                    }
                )

    schema = "tour_id bigint, itinerary string, length_micro bigint, moves int, saved_micro bigint"
    return tours.select("tour_id", "itinerary").mapInArrow(optimize_batches, schema)


def sample_seed_tours(
    tours: DataFrame, cities: CityMap, sharpness: float = 4.0, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a new population of the same size from an edge-frequency model of the top 10% of tours.

    The model counts how often each pair of cities is adjacent in the deduplicated elite tours. A small
    prior, larger for short legs, gives every leg a nonzero probability and dominates where counts are sparse.
    The counts are raised to the power `sharpness`: higher values give shorter but less diverse tours.

    Returns `(tour_id, itinerary, length_micro)`.
    """
    scored_df, population_size = score_population(tours, cities)
    is_elite = top_n_condition(
        scored_df,
        TOUR_RANK_ORDER,
        math.ceil(population_size / ELITE_FRACTION_DENOMINATOR),
        population_size,
    )
    elite_df = scored_df.filter(is_elite).select("itinerary").distinct()
    edge_counts = PRIOR_COUNT * np.exp(-cities.matrix / max(cities.matrix.mean(), 1))
    for a, b, count in count_adjacent_cities(elite_df, cities.alphabet).collect():
        edge_counts[[a, b], [b, a]] += count
    affinity = (edge_counts / edge_counts.max()) ** sharpness

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sampled = tour_arrays.sample_random_walks(
                affinity, batch["draws"].flatten().to_numpy().reshape(len(batch), -1)
            )
            lengths = tour_arrays.legs(sampled, cities.matrix).sum(axis=1)
            yield pa.record_batch(
                {
                    "tour_id": batch["id"],
                    "itinerary": cities.decode(sampled),
                    "length_micro": lengths,
                }
            )

    samples_df = tours.sparkSession.range(
        population_size,
        numPartitions=choose_partition_count(tours.sparkSession, population_size),
    )
    hash_exprs = (f"xxhash64({seed}L, {step}L, id)" for step in range(len(affinity)))
    draws_sql = ", ".join(
        f"(pmod({hash_expr}, {2**32}) + 0.5D) / {2**32}" for hash_expr in hash_exprs
    )
    samples_df = samples_df.selectExpr("id", f"array({draws_sql}) AS draws")
    return samples_df.mapInArrow(
        sample_batches, "tour_id bigint, itinerary string, length_micro bigint"
    )
