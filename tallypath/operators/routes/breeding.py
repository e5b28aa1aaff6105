"""Genetic algorithm steps for one generation, implemented as DataFrame transformations.

When several populations share a DataFrame, `keys` identify them, and counts and rates may be SQL expressions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypath.functions import itineraries, tour_arrays
from tallypath.functions.itineraries import ALPHABET
from tallypath.operators.ordering import top_n_condition
from tallypath.operators.routes.cities import CityMap
from tallypath.operators.routes.scoring import (
    TOUR_RANK_ORDER,
    count_adjacent_cities,
    rank_tours,
    with_tour_length,
)
from tallypath.runtime.lineage import checkpoint_and_count
from tallypath.runtime.sizing import get_shuffle_partitions

DEFAULT_RATE_PCT = 5
DEFAULT_SEED = 42


def get_parent_count(population_size: int, requested: int | None = None) -> int:
    """Return the number of parents, which defaults to half the population rounded down to an even number."""
    if requested is None:
        return 2 * (population_size // 4)
    if requested % 2 or not 0 <= requested <= population_size:
        raise ValueError(
            f"The number of parents must be even and from 0 to the population of {population_size}."
        )
    return requested


def score_population(tours: DataFrame, cities: CityMap) -> tuple[DataFrame, int]:
    """Return checkpointed `(tour_id, itinerary, length_micro)` rows and the number of tours."""
    return checkpoint_and_count(
        with_tour_length(tours.select("tour_id", "itinerary"), cities)
    )


def rank_population(tours: DataFrame, cities: CityMap) -> tuple[DataFrame, int]:
    """Return `(tour_id, itinerary, length_micro, rank)` rows and the number of tours."""
    # Ranking materializes its result, so a cache is enough to avoid rescoring between range sampling and the sort.
    scored = with_tour_length(tours.select("tour_id", "itinerary"), cities).persist()
    try:
        return rank_tours(scored), scored.count()
    finally:
        scored.unpersist()


def select_parents(ranked: DataFrame, parents: int | str) -> DataFrame:
    return ranked.filter(f"rank < {parents}")


def pair_parents(
    parents: DataFrame,
    *keys: str,
    partitions: int | None = None,
    apart: str | None = None,
) -> DataFrame:
    """Pair parents by rank (0 with 1, 2 with 3, and so on), returning `(pair_id, p1_id, p2_id, p1, p2)`.

    If the input is sorted by `keys` and rank, pass the SQL predicate `apart` to identify pairs that span a
    partition boundary. Only those rows are then shuffled.
    """
    if apart is not None:
        local_pairs = pair_adjacent_parents(parents.filter(f"NOT ({apart})"), *keys)
        return local_pairs.union(
            pair_parents(parents.filter(apart), *keys, partitions=partitions or 1)
        )
    return (
        parents.withColumn("pair_id", F.expr("rank div 2"))
        .repartition(
            partitions or get_shuffle_partitions(parents.sparkSession), "pair_id"
        )
        .groupBy(*keys, "pair_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(rank, tour_id, itinerary))) AS mates"
            )
        )
        .selectExpr(
            *keys,
            "pair_id",
            "mates[0].tour_id AS p1_id",
            "mates[1].tour_id AS p2_id",
            "mates[0].itinerary AS p1",
            "mates[1].itinerary AS p2",
        )
    )


def pair_adjacent_parents(parents: DataFrame, *keys: str) -> DataFrame:
    """Pair parents without a shuffle. Each even-ranked row must be directly followed by its mate in its partition."""

    def pair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remainder = []
        for batch in batches:
            rows = pa.concat_batches([*remainder, batch])
            paired_count = len(rows) - len(rows) % 2
            first, second = (
                rows.take(np.arange(offset, paired_count, 2)) for offset in (0, 1)
            )
            remainder = [rows.slice(paired_count)]
            parent_arrays = [
                parent[name]
                for name in ("tour_id", "itinerary")
                for parent in (first, second)
            ]
            yield pa.record_batch(
                [*first.columns[: len(keys) + 1], *parent_arrays], names=schema.names
            )

    with_pair_id = parents.selectExpr(
        *keys, "rank div 2 AS pair_id", "tour_id", "itinerary"
    )
    columns = (
        "tour_id AS p1_id",
        "tour_id AS p2_id",
        "itinerary AS p1",
        "itinerary AS p2",
    )
    schema = with_pair_id.selectExpr(*keys, "pair_id", *columns).schema.toNullable()
    return with_pair_id.mapInArrow(pair_rows, schema)


def greedy_crossover(
    pairs: DataFrame, cities: CityMap, *keys: str, pair_ids: str | None = None
) -> DataFrame:
    """Return two `(child_id, itinerary)` rows per pair: the `tour_arrays.crossover` child, then its complement.

    For deduplicated input, `pair_ids` names an array column with the ids of the identical pairs each row represents.
    """

    # Complementing the city indices here is much faster than translating each itinerary's characters afterwards.
    @F.arrow_udf("child string, complement string")
    def crossover_udf(p1: pa.Array, p2: pa.Array) -> pa.Array:
        child = tour_arrays.crossover(
            cities.encode(p1), cities.encode(p2), cities.matrix
        )
        child_arrays = [
            cities.decode(child),
            cities.decode(len(cities.alphabet) - 1 - child),
        ]
        return pa.StructArray.from_arrays(child_arrays, ["child", "complement"])

    offspring = pairs.withColumn("twins", crossover_udf("p1", "p2"))
    if pair_ids:
        offspring = offspring.selectExpr(
            *keys, "twins", f"explode({pair_ids}) AS pair_id"
        )
    unpivot_sql = "stack(2, 2 * pair_id, twins.child, 2 * pair_id + 1, twins.complement) AS (child_id, itinerary)"
    return offspring.selectExpr(*keys, unpivot_sql)


def complement_tours(tours: DataFrame, alphabet: str = ALPHABET) -> DataFrame:
    """Replace each city in every tour with the city at the same position in the reversed alphabet."""
    return tours.withColumn(
        "itinerary", itineraries.complement_itinerary("itinerary", alphabet)
    )


def swap_mutation(
    tours: DataFrame,
    id_col: str,
    rate_pct: int | str = DEFAULT_RATE_PCT,
    seed: int = DEFAULT_SEED,
    generation: int | str = 0,
) -> DataFrame:
    """Swap two random, possibly equal, positions of `itinerary` with a probability of `rate_pct` percent.

    The random value is a hash of the seed, the generation and `id_col`, so it is deterministic across
    repartitioning and task retries.
    """
    rand = f"pmod(xxhash64({seed}L, bigint({generation}), bigint({id_col})), 100 * length(itinerary) * length(itinerary))"
    first = F.expr(f"int({rand} div 100 % length(itinerary))")
    second = F.expr(f"int({rand} div 100 div length(itinerary))")
    swapped = F.when(
        F.expr(f"{rand} % 100 < {rate_pct}"),
        itineraries.swap_cities("itinerary", first, second),
    )
    return tours.withColumn("itinerary", F.coalesce(swapped, "itinerary"))


def replace_worst(
    ranked: DataFrame, children: DataFrame, survivors: int | str, *extra_cols: str
) -> DataFrame:
    """Build the next population: the top `survivors` tours, with their rank as `tour_id`, then the children."""
    elite = ranked.filter(f"rank < {survivors}").selectExpr(
        "rank AS tour_id", "false AS is_child", "itinerary", *extra_cols
    )
    offspring = children.selectExpr(
        f"child_id + {survivors} AS tour_id", "true AS is_child", "* EXCEPT (child_id)"
    )
    # Both sides read `ranked`, so Spark rewrites the second plan. Cached children must come first to hit the cache.
    return offspring.unionByName(elite, allowMissingColumns=True)


def next_generation(
    tours: DataFrame,
    cities: CityMap,
    rate_pct: int = DEFAULT_RATE_PCT,
    seed: int = DEFAULT_SEED,
    generation: int = 0,
    parents: int | None = None,
) -> DataFrame:
    """Run scoring, selection, crossover, mutation and replacement: `(tour_id, is_child, unmutated, itinerary)`."""
    ranked, size = rank_population(tours, cities)
    parents = get_parent_count(size, parents)
    children = greedy_crossover(pair_parents(select_parents(ranked, parents)), cities)
    mutated = swap_mutation(
        children.selectExpr("*", "itinerary AS unmutated"),
        "child_id",
        rate_pct,
        seed,
        generation,
    )
    return replace_worst(ranked, mutated, size - parents).selectExpr(
        "tour_id",
        "is_child",
        "coalesce(unmutated, itinerary) AS unmutated",
        "itinerary",
    )


def leg_frequencies(tours: DataFrame, cities: CityMap) -> DataFrame:
    """Count how often each city pair is adjacent, including zeros: `(city_a, city_b, parent_tours, other_tours)`."""
    scored, size = score_population(tours, cities)
    flagged = scored.withColumn(
        "is_parent",
        top_n_condition(scored, TOUR_RANK_ORDER, get_parent_count(size), size),
    )
    zero_counts = tours.sparkSession.range(
        1, len(cities.alphabet), numPartitions=1
    ).selectExpr(
        "false AS is_parent",
        "explode(sequence(0, int(id) - 1)) AS city_a",
        "int(id) AS city_b",
        "0L AS tours",
    )
    return (
        count_adjacent_cities(flagged, cities.alphabet, "is_parent")
        .union(zero_counts)
        .groupBy("city_a", "city_b")
        .agg(
            F.expr("sum(if(is_parent, tours, 0)) AS parent_tours"),
            F.expr("sum(if(is_parent, 0, tours)) AS other_tours"),
        )
    )
