"""Genetic algorithm for tours with any number of cities, on one or many maps at once.

Tours are rows `(*keys, tour_id, tour)`, and all tours of a map visit the same cities exactly once. A scored tour stores
its own leg lengths. Crossover only compares the two parents' legs, so no task needs a distance matrix and only children
need distance lookups. Given the same cities, IDs and seed, each generation matches the one produced by `breeding`.

Small populations with Euclidean distances are shuffled once and evolved entirely within a task, many at a time.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallypath.functions import tour_arrays
from tallypath.functions.geometry import array_distance_micro
from tallypath.operators.joins import Lookup
from tallypath.operators.ordering import top_k_per_group, with_running_totals
from tallypath.operators.routes.breeding import DEFAULT_RATE_PCT, DEFAULT_SEED
from tallypath.operators.routes.distance_tables import DistanceTable, CoordinateTable
from tallypath.operators.routes.scoring import TOUR_RANK_ORDER
from tallypath.runtime.lineage import (
    cut,
    materialize,
    materialize_with_cleanup,
    release,
)
from tallypath.runtime.sizing import get_shuffle_partitions

DEFAULT_PARENT_PCT = 50
# Size limit for a small population, counting the cities in all its tours plus its random draws for all generations.
MAX_SMALL_POPULATION = 50_000
# Approximate number of cities, summed over all tours, in each chunk of small populations that a task evolves.
CITIES_PER_PASS = 500_000
MISMATCHED_CITIES_MESSAGE = "All tours of a map must visit the same cities, once each."

DistanceSource = DistanceTable | CoordinateTable


def generate_initial_population(
    base_tours: DataFrame, size: int, keys: Sequence[str] = (), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Expand one `tour` per map into a population: the original as tour 0 and `size` - 1 deterministic permutations."""
    if size < 1:
        raise ValueError("A population has at least one tour.")
    hash_sql = f"xxhash64({', '.join([f'{seed}L', 'tour_id', 'city', *keys])})"
    permuted_sql = f"sort_array(transform(tour, city -> struct({hash_sql} AS draw, city AS city))).city"
    copies = base_tours.selectExpr(
        *keys, f"explode(sequence(0L, {size - 1}L)) AS tour_id", "tour"
    )
    repartitioned = copies.repartition(
        get_shuffle_partitions(base_tours.sparkSession), *keys, "tour_id"
    )
    return repartitioned.selectExpr(
        *keys, "tour_id", f"if(tour_id = 0, tour, {permuted_sql}) AS tour"
    )


def scored(
    tours: DataFrame, distances: DistanceSource, generation: int = 0
) -> DataFrame:
    """Score tours as `(*keys, tour_id, tour, legs, length_micro, generation)`, dropping null and empty ones."""
    with_legs = distances.closed_legs(
        tours.filter("size(tour) > 0").select(*distances.keys, "tour_id", "tour")
    )
    length = F.expr(
        "aggregate(legs, 0L, (total, leg) -> total + leg) - element_at(legs, -1)"
    )
    return with_legs.withColumns(
        {"length_micro": length, "generation": F.lit(generation)}
    )


def breed(
    population: DataFrame,
    distances: DistanceSource,
    generation: int = 0,
    rate_pct: int = DEFAULT_RATE_PCT,
    seed: int = DEFAULT_SEED,
    parent_pct: int = DEFAULT_PARENT_PCT,
) -> DataFrame:
    """Return the next `scored` generation of a materialized population. Children replace each map's longest tours.

    The shortest `parent_pct` percent of a map's tours, rounded down to an even count, are paired in rank order. Ranks
    are running counts over range partitions, so a map's population does not have to fit in one task.
    """
    keys = distances.keys
    group_cols = [*distances.keys, "generation"]
    parent_count_sql = _parent_count_sql(parent_pct)
    counts = population.groupBy(*group_cols).count()
    selection_counts = Lookup(
        counts.selectExpr(
            *group_cols,
            f"{parent_count_sql} AS parents",
            f"count - {parent_count_sql} AS survivors",
        ),
        *group_cols,
    )
    numbered = with_running_totals(population, keys, TOUR_RANK_ORDER, passed=F.lit(1))
    ranked = cut(
        selection_counts.join(numbered).withColumn("rank", F.col("passed") - 1)
    )
    children = _apply_swap_mutation(
        _breed_children(ranked.filter("rank < parents"), keys),
        keys,
        rate_pct,
        seed,
        generation,
    )
    child_tours = cut(
        children.selectExpr(*keys, "survivors + child_id AS tour_id", "tour")
    )
    survivors = ranked.filter("rank < survivors").withColumns(
        {"tour_id": F.col("rank"), "generation": F.lit(generation + 1)}
    )
    return survivors.select(*population.columns).unionByName(
        scored(child_tours, distances, generation + 1)
    )


def evolve(
    tours: DataFrame,
    distances: DistanceSource,
    generations: int,
    rate_pct: int = DEFAULT_RATE_PCT,
    seed: int = DEFAULT_SEED,
    parent_pct: int = DEFAULT_PARENT_PCT,
) -> DataFrame:
    """Run the genetic algorithm and return each map's improvement log `(*keys, generation, length_micro, tour)`.

    The latest row of a map's log holds its best route.
    """
    if generations < 1:
        raise ValueError("A search takes at least one generation.")
    settings = generations, rate_pct, seed, parent_pct
    if not isinstance(distances, CoordinateTable):
        return _evolve_across_tasks(tours, distances, *settings)

    def evolve_by_population_size() -> DataFrame:
        # The constant `_map` column provides a grouping key for a single map, which has no keys of its own.
        group_cols = [*distances.keys, "_map"]
        valid_tours = materialize(
            tours.filter("size(tour) > 0").selectExpr(
                *distances.keys, "0 AS _map", "tour_id", "tour"
            )
        )
        sorted_cities = F.sort_array("tour")
        map_stats = valid_tours.groupBy(*group_cols).agg(
            F.count("*").alias("count"),
            F.min(sorted_cities).alias("cities"),
            F.max(sorted_cities),
        )
        is_small = f"cities = others AND count * (size(cities) + {generations}) <= {MAX_SMALL_POPULATION}"
        small_maps = materialize(
            distances.located(
                map_stats.toDF(*group_cols, "count", "cities", "others")
                .filter(is_small)
                .drop("others")
            )
        )
        if (
            small_maps.selectExpr("coalesce(sum(count), 0)").first()[0]
            == valid_tours.count()
        ):
            return _evolve_within_tasks(
                valid_tours, small_maps, distances.keys, *settings
            )
        classified_tours = materialize(
            Lookup(small_maps.select(*group_cols, "count"), *group_cols).join(
                valid_tours, "left"
            )
        )
        small_map_logs = _evolve_within_tasks(
            classified_tours.filter("count > 0").drop("count"),
            small_maps,
            distances.keys,
            *settings,
        )
        return small_map_logs.unionByName(
            _evolve_across_tasks(
                classified_tours.filter("count IS NULL"), distances, *settings
            )
        )

    return materialize_with_cleanup(evolve_by_population_size)


def _parent_count_sql(parent_pct: int) -> str:
    """Return a SQL expression for the number of parents in a population of `count` tours."""
    if not 0 <= parent_pct <= 100:
        raise ValueError("The share of parents must be from 0 to 100 percent.")
    return f"2 * (count * {parent_pct} div 200)"


def _evolve_within_tasks(
    tours: DataFrame,
    maps: DataFrame,
    keys: Sequence[str],
    generations: int,
    rate_pct: int,
    seed: int,
    parent_pct: int,
) -> DataFrame:
    """Run `evolve` on the small populations in `maps (*keys, _map, count, places)`, packing each into one row."""

    def evolve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.column_stack(
                [
                    batch["count"],
                    batch["parents"],
                    pc.list_value_length(batch["cities"]),
                ]
            )
            for num_tours, num_parents, num_cities in np.unique(shapes, axis=0):
                matching_rows = np.flatnonzero(
                    (shapes == (num_tours, num_parents, num_cities)).all(axis=1)
                )
                for chunk in np.array_split(
                    matching_rows,
                    min(
                        len(matching_rows),
                        -(
                            -len(matching_rows)
                            * num_tours
                            * num_cities
                            // CITIES_PER_PASS
                        ),
                    ),
                ):
                    yield from _generate_improvement_batches(
                        batch.take(chunk), keys, generations, rate_pct
                    )

    group_cols = [*keys, "_map"]
    num_partitions = get_shuffle_partitions(tours.sparkSession)
    sorted_tours = F.expr(
        "flatten(sort_array(collect_list(struct(tour_id, tour))).tour) AS tours"
    )
    populations = (
        tours.repartition(num_partitions, *group_cols)
        .groupBy(*group_cols)
        .agg(sorted_tours)
        .join(maps, group_cols)
    )
    hash_args = ", ".join(
        [f"{seed}L", "at div parents", "at % parents", *(f"map.{key}" for key in keys)]
    )
    hashes_sql = f"transform(array_repeat(0, int({generations - 1} * parents)), (zero, at) -> xxhash64({hash_args})) AS hashes"
    with_parent_count = populations.selectExpr(
        "*",
        f"{_parent_count_sql(parent_pct)} AS parents",
        f"struct({', '.join(group_cols)}) AS map",
    )
    location_exprs = ("places.city AS cities", "places.x AS xs", "places.y AS ys")
    packed = with_parent_count.selectExpr(
        *keys, "count", "parents", "tours", *location_exprs, hashes_sql
    )
    schema_template = packed.selectExpr(
        *keys,
        "int(NULL) AS generation",
        "bigint(NULL) AS length_micro",
        "cities AS tour",
    )
    improvements = packed.mapInArrow(
        evolve_batches, schema_template.schema.toNullable()
    )
    return improvements.withColumn(
        "tour", F.col("tour").cast(dict(tours.dtypes)["tour"])
    )


def _generate_improvement_batches(
    maps: pa.RecordBatch, keys: Sequence[str], generations: int, rate_pct: int
) -> Iterator[pa.RecordBatch]:
    """Evolve maps with the same tour and city counts, yielding one batch of improvements per generation."""
    num_tours = maps["count"][0].as_py()
    num_parents = maps["parents"][0].as_py()
    num_cities = len(maps["cities"][0])
    list_cols = ("tours", "cities", "xs", "ys", "hashes")
    initial_tours, cities, xs, ys, hashes = (
        maps[name].flatten().to_numpy() for name in list_cols
    )
    map_indices = np.arange(len(maps))
    points = xs + 1j * ys
    hashes = hashes.reshape(len(maps), generations - 1, num_parents)

    def compute_closed_legs(city_indices: np.ndarray) -> np.ndarray:
        tour_points = points[city_indices + num_cities * map_indices[:, None, None]]
        return array_distance_micro(tour_points, np.roll(tour_points, -1, axis=2))

    tours = (
        initial_tours.reshape(len(maps), num_tours, num_cities)
        .argsort(axis=2)
        .argsort(axis=2)
    )
    legs, best_lengths = compute_closed_legs(tours), np.full(
        len(maps), np.iinfo(np.int64).max
    )
    for generation in range(generations):
        if generation and num_parents:
            parent_arrays = (
                values[:, offset:num_parents:2].reshape(-1, num_cities)
                for values in (tours, legs)
                for offset in (0, 1)
            )
            child = tour_arrays.crossover_from_leg_distances(*parent_arrays)
            with_complements = np.hstack([child, num_cities - 1 - child]).reshape(
                -1, num_cities
            )
            children = tour_arrays.apply_swap_mutation(
                with_complements, hashes[:, generation - 1].ravel(), rate_pct
            ).reshape(-1, num_parents, num_cities)
            tours[:, -num_parents:], legs[:, -num_parents:] = (
                children,
                compute_closed_legs(children),
            )
        lengths = legs[:, :, :-1].sum(axis=2)
        rank_order = map_indices[:, None], lengths.argsort(axis=1, kind="stable")
        tours, legs, min_lengths = (
            tours[rank_order],
            legs[rank_order],
            lengths.min(axis=1),
        )
        improved_maps, best_lengths = np.flatnonzero(
            min_lengths < best_lengths
        ), np.minimum(min_lengths, best_lengths)
        routes = cities[
            tours[improved_maps, 0] + num_cities * improved_maps[:, None]
        ].ravel()
        yield pa.record_batch(
            {
                **{key: maps[key].take(improved_maps) for key in keys},
                "generation": np.full(len(improved_maps), generation, np.int32),
                "length_micro": min_lengths[improved_maps],
                "tour": pa.ListArray.from_arrays(
                    num_cities * np.arange(len(improved_maps) + 1, dtype=np.int32),
                    routes,
                ),
            }
        )


def _evolve_across_tasks(
    tours: DataFrame,
    distances: DistanceSource,
    generations: int,
    rate_pct: int,
    seed: int,
    parent_pct: int,
) -> DataFrame:
    """Run `evolve` on populations of any size, using shuffles to rank and breed each generation."""
    keys = distances.keys

    def get_best_tours(population: DataFrame) -> DataFrame:
        best_tours = top_k_per_group(
            population.drop("legs"), [*keys, "generation"], TOUR_RANK_ORDER, 1
        )
        return best_tours.select(*keys, "generation", "length_micro", "tour")

    current = materialize_with_cleanup(partial(scored, tours, distances))
    improvements = materialize(get_best_tours(current))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("generation")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for generation in range(generations - 1):
        superseded = current, improvements
        current = materialize_with_cleanup(
            partial(breed, current, distances, generation, rate_pct, seed, parent_pct)
        )
        with_previous_best = improvements.union(get_best_tours(current)).withColumn(
            "record", F.min("length_micro").over(preceding_window)
        )
        improvements = materialize(
            with_previous_best.filter("record IS NULL OR length_micro < record").drop(
                "record"
            )
        )
        release(*superseded)
    release(current)
    return improvements


def _breed_children(parents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each parent pair's greedy crossover child, then its complement, as `(*keys, survivors, child_id, tour)`."""

    @F.arrow_udf("array<bigint>")
    def crossover_udf(
        first: pa.Array, second: pa.Array, first_legs: pa.Array, second_legs: pa.Array
    ) -> pa.Array:
        sizes = pc.list_value_length(first).to_numpy()
        if (sizes != pc.list_value_length(second).to_numpy()).any():
            raise ValueError(MISMATCHED_CITIES_MESSAGE)
        offsets = np.append(0, sizes.cumsum())
        columns = [
            list_array.flatten().to_numpy()
            for list_array in (first, second, first_legs, second_legs)
        ]
        children = np.empty(2 * offsets[-1], np.int64)
        for size in np.unique(sizes):
            row_offsets = offsets[:-1][sizes == size, None]
            children[2 * row_offsets + np.arange(2 * size)] = (
                _crossover_with_complements(
                    *(values[row_offsets + np.arange(size)] for values in columns)
                )
            )
        return pa.ListArray.from_arrays(pa.array(2 * offsets, pa.int32()), children)

    tour_sql = f"cast(slice(twins, twin * size + 1, size) AS {dict(parents.dtypes)['tour']}) AS tour"
    return (
        parents.withColumn("pair_id", F.expr("rank div 2"))
        .repartition(get_shuffle_partitions(parents.sparkSession), *keys, "pair_id")
        .groupBy(*keys, "pair_id", "survivors")
        .agg(
            F.expr("min_by(struct(tour, legs), rank) AS p1"),
            F.expr("max_by(struct(tour, legs), rank) AS p2"),
        )
        .select(
            *keys,
            "pair_id",
            "survivors",
            crossover_udf("p1.tour", "p2.tour", "p1.legs", "p2.legs").alias("twins"),
        )
        .selectExpr(
            "*", "int(size(twins) div 2) AS size", "explode(array(0, 1)) AS twin"
        )
        .selectExpr(*keys, "survivors", "2 * pair_id + twin AS child_id", tour_sql)
    )


def _crossover_with_complements(
    first: np.ndarray,
    second: np.ndarray,
    first_legs: np.ndarray,
    second_legs: np.ndarray,
) -> np.ndarray:
    """Return each child concatenated with its complement, which swaps the i-th lowest and i-th highest cities."""
    cities = np.sort(first, axis=1)
    if (cities != np.sort(second, axis=1)).any() or not np.diff(cities, axis=1).all():
        raise ValueError(MISMATCHED_CITIES_MESSAGE)
    indexed_parents = (
        parent.argsort(axis=1).argsort(axis=1) for parent in (first, second)
    )
    child = tour_arrays.crossover_from_leg_distances(
        *indexed_parents, first_legs, second_legs
    )
    return np.take_along_axis(
        cities, np.hstack([child, cities.shape[1] - 1 - child]), axis=1
    )


def _apply_swap_mutation(
    children: DataFrame, keys: Sequence[str], rate_pct: int, seed: int, generation: int
) -> DataFrame:
    """Apply the equivalent of `breeding.swap_mutation` to array tours, with different random draws for each map."""
    hash_args = ", ".join([f"{seed}L", f"{generation}L", "child_id", *keys])
    first_index = "int(draw div 100 % size(tour))"
    second_index = "int(draw div 100 div size(tour))"
    source_index = f"CASE at WHEN {first_index} THEN {second_index} WHEN {second_index} THEN {first_index} ELSE at END"
    mutation_sql = f"if(draw % 100 < {rate_pct}, transform(tour, (city, at) -> tour[{source_index}]), tour)"
    with_draw = children.withColumn(
        "draw", F.expr(f"pmod(xxhash64({hash_args}), 100L * size(tour) * size(tour))")
    )
    return with_draw.withColumn("tour", F.expr(mutation_sql)).drop("draw")
