"""Multi-generation genetic algorithms over valid `(tour_id, itinerary)` tours."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallypath.functions import itineraries
from tallypath.operators.ordering import POSITION_BITS
from tallypath.operators.routes import breeding
from tallypath.operators.routes.breeding import DEFAULT_RATE_PCT, DEFAULT_SEED
from tallypath.operators.routes.cities import CityMap
from tallypath.operators.routes.runs import Runs
from tallypath.operators.routes.scoring import TOUR_RANK_ORDER, with_tour_length
from tallypath.runtime.lineage import (
    checkpoint_with_metrics,
    checkpoint_with_metrics_and_clean_shuffle,
    release,
)
from tallypath.runtime.sizing import (
    bind_to_session,
    create_loop_session,
    choose_partition_count,
)
from tallypath.sources.tables import create_local_table

DEFAULT_GENERATIONS = 150

_GENERATION_KEYS = ("population", "generation")
_SWEEP_SCHEMA = (
    "trial int, generation int, parents bigint, population bigint, distinct_tours bigint, mean_micro double,"
    " itinerary string, length_micro bigint"
)


class Generation:
    """One generation of a few independent populations, range-sorted by tour length and checkpointed.

    `ranked` has the columns `(population, generation, tour_id, itinerary, length_micro, rank)`. `sizes` and
    `bests` map each population to its tour count and its shortest tour.
    """

    def __init__(
        self,
        scored: DataFrame,
        cities: CityMap,
        number: int,
        num_populations: int,
        num_partitions: int,
    ):
        self.cities = cities
        self.number = number
        self._layout = (num_populations, num_partitions)
        order_by = ["population", *TOUR_RANK_ORDER]
        columns = [*_GENERATION_KEYS, "tour_id", "itinerary", "length_micro"]
        # Encode the itineraries: they dominate the shuffle size, and the shuffle codec cannot compress them.
        encoded = scored.select(*columns).withColumn(
            "itinerary", itineraries.encode_itinerary("itinerary", cities.alphabet)
        )
        sorted_df = encoded.repartitionByRange(
            num_partitions, *order_by
        ).sortWithinPartitions(*order_by)
        sorted_df = sorted_df.withColumn(
            "itinerary", itineraries.decode_itinerary("itinerary", cities.alphabet)
        )

        # The checkpoint pass also counts rows per (partition, population) segment, to convert row positions to ranks.
        # The sketch is sized to track every segment, so its counts are exact.
        partition_sql = f"int(shiftright(place, {POSITION_BITS}))"
        max_segments = num_partitions + num_populations
        best_template = (
            "min(if(population = {}, struct(length_micro, tour_id, itinerary), NULL))"
        )
        self._saved, metrics = checkpoint_with_metrics_and_clean_shuffle(
            sorted_df.selectExpr(*columns, "monotonically_increasing_id() AS place"),
            counts=f"approx_top_k({partition_sql} * {num_populations}L + population, {max_segments}, {2 * max_segments + 8})",
            bests=f"array({', '.join(map(best_template.format, range(num_populations)))})",
        )
        self.bests = {
            population: best for population, best in enumerate(metrics["bests"]) if best
        }
        self.sizes = Counter()
        partition_sizes = Counter()
        self._parted = []
        for segment, size in sorted(metrics["counts"]):
            # A partition that starts at an odd rank splits a parent pair across the boundary.
            if self.sizes[segment % num_populations] % 2:
                self._parted.append(
                    self.sizes[segment % num_populations] // 2 * num_populations
                    + segment % num_populations
                )
            self.sizes[segment % num_populations] += size
            partition_sizes[segment // num_populations] += size
        offset = f"{_lookup_sql(partition_sql, _compute_offsets(partition_sizes))} - {_lookup_sql('population', _compute_offsets(self.sizes))}"
        self.ranked = self._saved.selectExpr(
            *columns, f"(place & {2**POSITION_BITS - 1}) + {offset} AS rank"
        )

    @classmethod
    def of(
        cls, tours: DataFrame, cities: CityMap, number: int = 0, population: str = "0"
    ) -> "Generation":
        """Score and rank `tours`. The SQL expression `population` assigns each tour a 0-based population id."""
        assigned = tours.selectExpr(
            f"int({population}) AS population",
            f"{number} AS generation",
            "tour_id",
            "itinerary",
        )
        scored, metrics = checkpoint_with_metrics(
            with_tour_length(assigned, cities), size="count(*)", last="max(population)"
        )
        num_populations = (metrics["last"] or 0) + 1
        num_partitions = choose_partition_count(tours.sparkSession, metrics["size"])
        initial = cls(
            bind_to_session(
                scored, create_loop_session(tours.sparkSession, num_partitions)
            ),
            cities,
            number,
            num_populations,
            num_partitions,
        )
        release(scored)
        return initial

    def breed(
        self,
        rates_pct: Sequence[int],
        seed: int,
        parents: Sequence[int | None] | None = None,
    ) -> "Generation":
        """Breed the next generation using per-population mutation rates and parent counts, and release this one."""
        parent_counts = {
            i: breeding.get_parent_count(size, parents[i] if parents else None)
            for i, size in self.sizes.items()
        }
        survivors_sql = _lookup_sql(
            "population",
            {i: self.sizes[i] - count for i, count in parent_counts.items()},
        )
        rate_pct = _lookup_sql("population", dict(enumerate(rates_pct)))
        selected = breeding.select_parents(
            self.ranked, _lookup_sql("population", parent_counts)
        )
        is_split_pair = f"rank div 2 * {self._layout[0]} + population IN ({', '.join(map(str, [-1, *self._parted]))})"
        pairs = breeding.pair_parents(selected, *_GENERATION_KEYS, apart=is_split_pair)
        children = breeding.greedy_crossover(pairs, self.cities, *_GENERATION_KEYS)
        children = with_tour_length(
            breeding.swap_mutation(children, "child_id", rate_pct, seed, "generation"),
            self.cities,
        )
        # A range sort scans its input twice, first to sample it. Cache the children so they are computed only once.
        children.persist()
        try:
            replaced = breeding.replace_worst(
                self.ranked, children, survivors_sql, *_GENERATION_KEYS, "length_micro"
            )
            return self._superseded_by(
                replaced.withColumn("generation", F.expr("generation + 1")),
                self.number + 1,
            )
        finally:
            children.unpersist()

    def migrate(self) -> "Generation":
        """Apply ring migration: a copy of each population's best tour replaces the next population's worst."""
        ring = sorted(self.sizes)
        migrant_rows = [
            (target, self.sizes[target] - 1, *self.bests[ring[i - 1]])
            for i, target in enumerate(ring)
        ]
        schema = "population int, rank bigint, new_length bigint, old_id bigint, migrant string"
        migrants = F.broadcast(
            create_local_table(self.ranked.sparkSession, migrant_rows, schema)
        )
        migrated = self.ranked.join(
            migrants, ["population", "rank"], "left"
        ).withColumns(
            {
                "itinerary": F.coalesce("migrant", "itinerary"),
                "length_micro": F.coalesce("new_length", "length_micro"),
            }
        )
        return self._superseded_by(migrated, self.number)

    def distinct_tours(self) -> dict[int, int]:
        """Count the distinct itineraries in each population.

        Identical itineraries have the same length, so only those with a batch's first or last length can also
        appear in another batch. The rest are counted within their batch and are not shuffled.
        """
        tours = self.ranked.select("population", "length_micro", "itinerary")
        partials = tours.mapInArrow(
            _count_distinct_per_batch,
            "population int, itinerary string, settled bigint",
        )
        distinct_count = F.count_distinct("itinerary") + F.sum("settled")
        return dict(partials.groupBy("population").agg(distinct_count).collect())

    def release(self) -> None:
        release(self._saved)

    def _superseded_by(self, scored: DataFrame, number: int) -> "Generation":
        successor = Generation(scored, self.cities, number, *self._layout)
        self.release()
        return successor


def build_improvement_log(history: DataFrame) -> DataFrame:
    """Given one row per `generation`, keep the first row and each row that sets a new minimum length."""
    preceding_window = Window.orderBy("generation").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_previous_best = history.withColumn(
        "record", F.min("length_micro").over(preceding_window)
    )
    return with_previous_best.filter("record IS NULL OR length_micro < record").drop(
        "record"
    )


def evolve(
    tours: DataFrame,
    cities: CityMap,
    generations: int = DEFAULT_GENERATIONS,
    rate_pct: int = DEFAULT_RATE_PCT,
    seed: int = DEFAULT_SEED,
    parents: int | None = None,
) -> DataFrame:
    """Run the genetic algorithm and return the improvement log `(generation, length_micro, itinerary)`.

    The last row is the best route found.
    """
    if generations < 1:
        raise ValueError("A search takes at least one generation.")
    current, history = Runs.of(tours, cities), []
    parents = breeding.get_parent_count(current.size, parents)
    for generation in range(generations if current.size else 0):
        if generation:
            current = current.breed(rate_pct, seed, parents, steady=True)
        history.append((generation, current.best.length_micro, current.best.itinerary))
    current.release()
    schema = "generation int, length_micro bigint, itinerary string"
    return build_improvement_log(
        create_local_table(tours.sparkSession, history, schema)
    )


def mutation_rate_sweep(
    tours: DataFrame,
    cities: CityMap,
    rates_pct: Sequence[int],
    breedings: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evolve the same tours at each mutation rate, reporting size, diversity, best and mean length per generation."""
    return _run_sweep(
        tours, cities, rates_pct, [50] * len(rates_pct), breedings, seed
    ).select(
        F.get(F.lit(list(rates_pct)), "trial").alias("rate_pct"),
        "generation",
        "population",
        "distinct_tours",
        F.col("length_micro").alias("best_micro"),
        "mean_micro",
    )


def parent_count_sweep(
    tours: DataFrame, cities: CityMap, parent_pcts: Sequence[int], breedings: int
) -> DataFrame:
    """Evolve the same tours at each parent percentage without mutation, reporting metrics per generation."""
    trials = _run_sweep(
        tours, cities, [0] * len(parent_pcts), parent_pcts, breedings, DEFAULT_SEED
    )
    return trials.select(
        F.get(F.lit(list(parent_pcts)), "trial").alias("parent_pct"),
        *trials.columns[1:],
    )


def island_evolution(
    tours: DataFrame,
    cities: CityMap,
    islands: int,
    breedings: int,
    migrate_every: int,
    rate_pct: int = 0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each island's best tour per generation as `(island, generation, population, itinerary, length_micro)`.

    Tours are assigned to islands by id modulo `islands`. Every `migrate_every` generations, each island's best
    tour replaces the worst tour of the next non-empty island. Results are recorded before migration.
    """
    if min(islands, migrate_every) < 1 or breedings < 0:
        raise ValueError(
            "There must be at least one island and one breeding between migrations."
        )
    current = Generation.of(tours, cities, population=f"pmod(tour_id, {islands})")
    history = []
    for generation in range(breedings + 1 if current.sizes else 0):
        if generation:
            current = current.breed([rate_pct] * islands, seed)
        for island, best in current.bests.items():
            history.append(
                (
                    island,
                    generation,
                    current.sizes[island],
                    best.itinerary,
                    best.length_micro,
                )
            )
        if 0 < generation < breedings and generation % migrate_every == 0:
            current = current.migrate()
    current.release()
    schema = "island int, generation int, population bigint, itinerary string, length_micro bigint"
    return create_local_table(tours.sparkSession, history, schema)


def _run_sweep(
    tours: DataFrame,
    cities: CityMap,
    rates_pct: Sequence[int],
    parent_pcts: Sequence[int],
    breedings: int,
    seed: int,
) -> DataFrame:
    """Evolve one copy of the tours per trial, each with its own mutation rate and parent percentage."""
    replicated = tours.selectExpr(
        "*", f"explode(sequence(0, {len(rates_pct) - 1})) AS trial"
    )
    current = Generation.of(replicated, cities, population="trial")
    history = []
    size = current.sizes[0]
    parents = [
        breeding.get_parent_count(size, 2 * (size * percent // 200))
        for percent in parent_pcts
    ]
    mean_length = F.avg(F.col("length_micro").cast("decimal(20)")).cast("double")
    for generation in range(breedings + 1 if size else 0):
        if generation:
            current = current.breed(rates_pct, seed, parents)
        distinct_counts = current.distinct_tours()
        for trial, mean in (
            current.ranked.groupBy("population").agg(mean_length).collect()
        ):
            best = current.bests[trial]
            distinct = distinct_counts[trial]
            history.append(
                (
                    trial,
                    generation,
                    parents[trial],
                    size,
                    distinct,
                    mean,
                    best.itinerary,
                    best.length_micro,
                )
            )
    current.release()
    return create_local_table(tours.sparkSession, history, _SWEEP_SCHEMA)


def _count_distinct_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each sorted batch's distinct boundary itineraries, and per-population distinct counts of the rest."""
    for batch in batches:
        distinct_tours = pa.table(batch).group_by(batch.schema.names).aggregate([])
        is_boundary = pc.is_in(
            distinct_tours["length_micro"],
            batch["length_micro"].take([0, len(batch) - 1]),
        )
        boundary_tours = distinct_tours.filter(is_boundary).drop_columns("length_micro")
        yield from boundary_tours.append_column(
            "settled", pa.repeat(0, len(boundary_tours))
        ).to_batches()
        counts = (
            distinct_tours.filter(pc.invert(is_boundary))
            .group_by("population")
            .aggregate([([], "count_all")])
        )
        nulls = pa.nulls(len(counts), boundary_tours.schema.field("itinerary").type)
        yield from counts.add_column(1, "itinerary", nulls).rename_columns(
            {"count_all": "settled"}
        ).to_batches()


def _compute_offsets(sizes: Mapping[int, int]) -> dict[int, int]:
    return dict(
        zip(sorted(sizes), accumulate((sizes[key] for key in sorted(sizes)), initial=0))
    )


def _lookup_sql(key_sql: str, values: Mapping[int, int]) -> str:
    """Build a SQL expression that looks up the small integer expression `key_sql` in `values`."""
    return f"array({', '.join(f'{values.get(i, 0)}L' for i in range(max(values, default=0) + 1))})[{key_sql}]"
