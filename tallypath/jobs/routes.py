"""Jobs that load tour populations and evolve them with a genetic algorithm."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypath.functions import itineraries
from tallypath.functions.itineraries import ALPHABET
from tallypath.operators.routes.breeding import DEFAULT_RATE_PCT, DEFAULT_SEED
from tallypath.operators.routes.cities import CityMap
from tallypath.operators.routes.evolution import DEFAULT_GENERATIONS, Generation, evolve
from tallypath.runtime import files
from tallypath.sources.route_files import read_cities, read_tours, write_tours
from tallypath.sources.tables import write_table
from tallypath.sources.versioned import VersionedTable


def evolve_from_files(
    spark: SparkSession,
    tour_path: str,
    city_path: str,
    quarantine_path: str,
    generations: int = DEFAULT_GENERATIONS,
    rate_pct: int = DEFAULT_RATE_PCT,
    seed: int = DEFAULT_SEED,
    alphabet: str = ALPHABET,
    parents: int | None = None,
) -> DataFrame:
    """Evolve the itineraries in `tour_path` using the city map in `city_path`, and return the improvement log.

    Invalid tours are written to `quarantine_path`. The job fails unless the map lists every city exactly once.
    """
    cities = CityMap.of(read_cities(spark, city_path), alphabet)
    tours = _read_validated_tours(spark, tour_path, quarantine_path, alphabet)
    return evolve(
        tours.filter("status = 'ok'"), cities, generations, rate_pct, seed, parents
    )


def load_tours(
    spark: SparkSession,
    tour_path: str,
    table_path: str,
    quarantine_path: str,
    alphabet: str = ALPHABET,
) -> DataFrame:
    """Write a file's valid tours as arrays of city indices, and quarantine the invalid ones with their status.

    Returns `(position, itinerary, status, tour)` for every token in the file.
    """
    tour_col = F.when(
        F.col("status") == "ok", itineraries.encode("itinerary", alphabet)
    )
    tours = _read_validated_tours(
        spark, tour_path, quarantine_path, alphabet
    ).withColumn("tour", tour_col)
    write_table(tours.filter("status = 'ok'").select("tour_id", "tour"), table_path)
    return tours.withColumnRenamed("tour_id", "position")


class ResumableEvolution:
    """A genetic search that checkpoints its generations under `path` so that a later run can resume it.

    The generation number is used as the version in `generations`. A resumed run gives the same result as an
    uninterrupted one. A directory created with a different map, mutation rate, seed or `parents` is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cities: CityMap,
        rate_pct: int = DEFAULT_RATE_PCT,
        seed: int = DEFAULT_SEED,
        parents: int | None = None,
    ):
        # Runs that use the default number of parents omit `parents` from the directory's metadata.
        optional_params = {} if parents is None else {"parents": parents}
        files.claim_folder(
            spark,
            path,
            map=(cities.alphabet, cities.matrix.tolist()),
            rate=rate_pct,
            seed=seed,
            **optional_params
        )
        self.cities = cities
        self.rate_pct = rate_pct
        self.seed = seed
        self.parents = parents
        self.generations = VersionedTable(
            spark, path, "tour_id bigint, itinerary string, length_micro bigint"
        )

    def run(
        self, tours: DataFrame, until_generation: int, checkpoint_interval: int = 10
    ) -> DataFrame:
        """Evolve from the last complete checkpoint, or from `tours` if there is none; return the latest generation."""
        if checkpoint_interval < 1:
            raise ValueError("There must be at least one generation between saves.")
        last_version = self.generations.latest_version()
        if last_version < until_generation:
            generation = Generation.of(
                self.generations.read() if last_version >= 0 else tours,
                self.cities,
                max(last_version, 0),
            )
            while last_version < until_generation:
                for _ in range(
                    min(checkpoint_interval, until_generation - generation.number)
                ):
                    generation = generation.breed(
                        [self.rate_pct], self.seed, [self.parents]
                    )
                self.generations.replace(generation.ranked, generation.number)
                last_version = generation.number
            generation.release()
        return self.generations.read()

    def export(self, output_path: str) -> None:
        """Write the latest checkpointed generation as a tour file that can seed a later search."""
        write_tours(self.generations.read(), output_path)


def _read_validated_tours(
    spark: SparkSession, tour_path: str, quarantine_path: str, alphabet: str
) -> DataFrame:
    tours = read_tours(spark, tour_path).withColumn(
        "status", itineraries.validate_itinerary("itinerary", alphabet)
    )
    write_table(tours.filter("status != 'ok'"), quarantine_path)
    return tours
