"""Detection of negative-weight cycles, which prevent a shortest-path search from converging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypath.operators.graph.edges import with_reverse_edges
from tallypath.operators.graph.network import Network
from tallypath.operators.joins import Lookup
from tallypath.runtime.lineage import checkpoint_and_count, materialize

COST_LABELS = {"cost": "weight"}


class NegativeCycleError(ValueError):
    """Raised when a search reaches negative cycles. `vertices` is a DataFrame of vertices on those cycles."""

    def __init__(self, vertices: DataFrame):
        example_vertex = vertices.agg(F.min("vertex")).first()[0]
        super().__init__(
            f"Distances are undefined: the search reaches a negative cycle through vertex {example_vertex!r}."
        )
        self.vertices = vertices


def search_with_cycle_detection(
    network: Network, seeds: DataFrame, first_check: int, budget: int | None = None
) -> DataFrame:
    """Return the minimum `cost` from the seeds and the fewest `hops` that achieve it, or raise `NegativeCycleError`.

    Running one step per vertex to prove that a cycle exists is infeasible on a large graph. Instead, a search that
    has not converged by step `first_check` is checked for cycles, and rechecked each time the step count doubles.
    """
    next_check = first_check
    for progress in network.searching(
        seeds.selectExpr("*", "0L AS hops"), COST_LABELS, budget=budget, count_hops=True
    ):
        costs = progress.state.drop("active")
        if not progress.settled and progress.steps >= next_check:
            next_check = 2 * progress.steps
            cycle_vertices, n_cycle_vertices = find_cycle_vertices(
                _best_predecessors(network, costs)
            )
            if n_cycle_vertices:
                raise NegativeCycleError(cycle_vertices)
    return costs


def find_vertices_reaching_negative_cycles(edges: DataFrame) -> DataFrame:
    """Return the vertices that are on a negative cycle or have a path to one.

    Every negative cycle has a starting edge from which the cumulative weight stays below zero, so only such
    walks are explored. Vertices that reach a detected cycle are excluded and the search repeats until it converges.
    """
    network = Network(with_reverse_edges(edges, back_weight="0"))
    seeds = (
        edges.filter("weight < 0").selectExpr("src AS vertex", "0L AS cost").distinct()
    )
    affected_vertices = network.vertices.limit(0)
    while True:
        try:
            search_with_cycle_detection(
                network,
                seeds.join(affected_vertices, "vertex", "left_anti"),
                first_check=1,
                budget=-1,
            )
            return affected_vertices
        except NegativeCycleError as error:
            backward_seeds = error.vertices.union(affected_vertices).selectExpr(
                "vertex", "0L AS mark"
            )
            affected_vertices = materialize(
                network.search(backward_seeds, {"mark": "back_weight"}).select("vertex")
            )


def _best_predecessors(network: Network, costs: DataFrame) -> DataFrame:
    """Return `(vertex, ancestor)` for each vertex whose best predecessor matches or improves its cost and hops.

    The hop count cannot increase at every step around a cycle of these links, so the cycle's weight is negative.
    """
    min_candidate = F.expr(
        "min(struct(cost + weight AS cost, hops + 1 AS hops, vertex AS src))"
    )
    best_candidates = (
        network.follow(costs)
        .filter("weight IS NOT NULL")
        .groupBy("dst")
        .agg(min_candidate)
        .toDF("vertex", "offer")
    )
    is_no_worse = "offer.cost < cost OR offer.cost = cost AND offer.hops <= hops"
    return (
        best_candidates.join(costs, "vertex")
        .filter(is_no_worse)
        .selectExpr("vertex", "offer.src AS ancestor")
    )


def find_cycle_vertices(pointers: DataFrame) -> tuple[DataFrame, int]:
    """Return the vertices on cycles in `pointers (vertex, ancestor)` and their count, using pointer doubling.

    Each iteration drops vertices whose ancestor chain terminates and vertices with no incoming pointer.
    """
    pointers, n_remaining = checkpoint_and_count(pointers)
    n_previous = None
    while n_remaining not in (0, n_previous):
        referenced = pointers.join(
            pointers.selectExpr("ancestor AS vertex").distinct(), "vertex", "left_semi"
        )
        doubled = Lookup(pointers.toDF("ancestor", "further"), "ancestor").join(
            referenced
        )
        n_previous = n_remaining
        pointers, n_remaining = checkpoint_and_count(
            doubled.selectExpr("vertex", "further AS ancestor")
        )
    return pointers.select("vertex"), n_remaining
