"""Queries over the population in `tours`, the coordinates in `cities` and the routing problems in `route_stops`."""

from pyspark.sql import DataFrame, SparkSession

from tallypath.jobs.routes import ResumableEvolution
from tallypath.operators.routes import (
    breeding,
    depots,
    evolution,
    improving,
    matrices,
    populations,
    scoring,
    stops,
)
from tallypath.operators.routes.cities import CityMap
from tallypath.operators.routes.distance_tables import DistanceTable, CoordinateTable
from tallypath.plans.graph import DEPOTS, load_road_edges
from tallypath.runtime.lineage import cut, new_scratch_path
from tallypath.sources.tables import read_table

QUANTILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)
SWEEP_MUTATION_RATES_PCT = (0, 5, 50)
SWEEP_PARENT_PCTS = (25, 50, 75)
TRIAL_BREEDING_ROUNDS = 9
TOURS_PER_ROUTE = 24


def load_population(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return scoring.filter_valid_tours(
        read_table(spark, data_dir, "tours", spread)
    ).select("tour_id", "itinerary")


def load_city_map(spark: SparkSession, data_dir: str) -> CityMap:
    return CityMap.of(read_table(spark, data_dir, "cities"))


def load_listed_routes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DistanceTable]:
    """Return each routing problem's tour in listed stop order, and a stored table of distances between its stops."""
    route_stops = read_table(spark, data_dir, "route_stops")
    tours = cut(matrices.build_initial_tours(route_stops))
    coordinates = matrices.filter_valid_stops(route_stops).withColumnRenamed(
        "stop_no", "city"
    )
    return tours, DistanceTable.along(tours, coordinates, ["route_id"]).write(
        new_scratch_path(spark, "distances")
    )


def encode_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every valid tour as an array of city indices."""
    return scoring.encode_tours(load_population(spark, data_dir, spread=True))


def tour_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of every valid tour."""
    return scoring.with_tour_length(
        load_population(spark, data_dir), load_city_map(spark, data_dir)
    )


def tour_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every valid tour into one row per leg, with the cumulative distance."""
    return scoring.explode_tour_legs(
        load_population(spark, data_dir, spread=True), load_city_map(spark, data_dir)
    )


def rank_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every valid tour's exact rank by length."""
    ranked, _ = breeding.rank_population(
        load_population(spark, data_dir), load_city_map(spark, data_dir)
    )
    return ranked.drop("itinerary")


def best_tour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest tour in the population."""
    return scoring.get_best_tour(tour_lengths(spark, data_dir))


def best_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 shortest distinct routes."""
    return scoring.get_best_routes(
        load_population(spark, data_dir), load_city_map(spark, data_dir)
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tour length quantiles without ranking the population."""
    return scoring.length_quantiles(tour_lengths(spark, data_dir), QUANTILE_PERCENTS)


def network_tour_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every valid tour's length using road distances between the cities' depots."""
    return scoring.compute_road_lengths(
        load_population(spark, data_dir), load_road_edges(spark, data_dir), DEPOTS
    )


def road_route_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a short road route through all depots, including the path for each leg."""
    return depots.plan_road_route(load_road_edges(spark, data_dir), DEPOTS)


def select_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best half of the population, by tour length, as parents."""
    ranked, population_size = breeding.rank_population(
        load_population(spark, data_dir), load_city_map(spark, data_dir)
    )
    return breeding.select_parents(ranked, breeding.get_parent_count(population_size))


def parent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the selected parents by adjacent rank."""
    return breeding.pair_parents(select_parents(spark, data_dir))


def greedy_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply greedy crossover to each parent pair and return both children with their lengths."""
    cities = load_city_map(spark, data_dir)
    return scoring.with_tour_length(
        breeding.greedy_crossover(parent_pairs(spark, data_dir), cities), cities
    )


def complement_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complement every valid tour by mapping its city labels onto the reversed alphabet."""
    return breeding.complement_tours(load_population(spark, data_dir))


def swap_mutation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid tour before and after deterministic swap mutation at a 5% rate."""
    tours = load_population(spark, data_dir).selectExpr(
        "tour_id", "itinerary AS original", "itinerary"
    )
    return breeding.swap_mutation(tours, "tour_id").withColumnRenamed(
        "itinerary", "mutated"
    )


def replace_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the population's worst tours with unmutated children."""
    return breeding.next_generation(
        load_population(spark, data_dir), load_city_map(spark, data_dir), 0
    ).drop("unmutated")


def next_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the population by one generation."""
    return breeding.next_generation(
        load_population(spark, data_dir), load_city_map(spark, data_dir)
    )


def improvement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a ten-generation trial of the genetic algorithm and return its improvement log."""
    return evolution.evolve(
        load_population(spark, data_dir),
        load_city_map(spark, data_dir),
        TRIAL_BREEDING_ROUNDS + 1,
    )


def evolve_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve to generation 3, resume from the checkpoint to generation 6, then export and return the population."""
    output_dir = new_scratch_path(spark, "evolution")
    tours = load_population(spark, data_dir)
    cities = load_city_map(spark, data_dir)
    ResumableEvolution(spark, f"{output_dir}/saved", cities, rate_pct=0).run(
        tours, until_generation=3
    )
    resumed_job = ResumableEvolution(spark, f"{output_dir}/saved", cities, rate_pct=0)
    final_population = resumed_job.run(tours, until_generation=6)
    resumed_job.export(f"{output_dir}/itineraries")
    return final_population


def mutation_rate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare convergence and diversity per generation at mutation rates of 0, 5 and 50%."""
    tours = load_population(spark, data_dir)
    cities = load_city_map(spark, data_dir)
    return evolution.mutation_rate_sweep(
        tours, cities, SWEEP_MUTATION_RATES_PCT, TRIAL_BREEDING_ROUNDS
    )


def parent_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare convergence and diversity per generation with 25, 50 or 75% of tours selected as parents."""
    tours = load_population(spark, data_dir)
    cities = load_city_map(spark, data_dir)
    return evolution.parent_count_sweep(
        tours, cities, SWEEP_PARENT_PCTS, TRIAL_BREEDING_ROUNDS
    )


def island_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best tours from an eight-island model in which top tours migrate every three generations."""
    tours = load_population(spark, data_dir)
    cities = load_city_map(spark, data_dir)
    return evolution.island_evolution(
        tours, cities, islands=8, breedings=TRIAL_BREEDING_ROUNDS, migrate_every=3
    )


def leg_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of cities is adjacent in parent and non-parent tours."""
    return breeding.leg_frequencies(
        load_population(spark, data_dir), load_city_map(spark, data_dir)
    )


def polish_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 2-opt local search to every valid tour until no segment reversal shortens it."""
    return improving.polish_tours(
        load_population(spark, data_dir, spread=True), load_city_map(spark, data_dir)
    )


def learned_tour_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample an improved initial population from patterns shared by the best tours."""
    return improving.sample_seed_tours(
        load_population(spark, data_dir), load_city_map(spark, data_dir)
    )


def distance_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Euclidean distance matrix for every routing problem."""
    return matrices.build_distance_matrices(read_table(spark, data_dir, "route_stops"))


def route_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every routing problem's legs in listed stop order, with the cumulative distance."""
    return scoring.explode_tour_legs(*load_listed_routes(spark, data_dir)).drop(
        "tour_id"
    )


def route_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every routing problem's stops in listed order, with the route length."""
    return scoring.with_tour_length(*load_listed_routes(spark, data_dir)).drop(
        "tour_id"
    )


def route_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve every routing problem for ten generations and return the improvement log.

    Each initial population consists of the listed stop order and random permutations of it.
    """
    route_stops = read_table(spark, data_dir, "route_stops")
    keys = ["route_id"]
    coordinates = CoordinateTable(
        matrices.filter_valid_stops(route_stops).withColumnRenamed("stop_no", "city"),
        keys,
    )
    tours = populations.generate_initial_population(
        matrices.build_initial_tours(route_stops), TOURS_PER_ROUTE, keys
    )
    return populations.evolve(
        tours, coordinates, TRIAL_BREEDING_ROUNDS + 1
    ).withColumnRenamed("tour", "visits")


def nearest_neighbour_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an initial route for every routing problem using the nearest-neighbour heuristic."""
    return stops.nearest_neighbour_routes(read_table(spark, data_dir, "route_stops"))


def route_lower_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a lower bound on the route length for every routing problem."""
    return stops.route_lower_bounds(read_table(spark, data_dir, "route_stops"))


def batch_route_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for a short route for every routing problem."""
    return stops.search_routes(read_table(spark, data_dir, "route_stops"))
