"""Delta-stepping over stored edges with non-negative weights, where the work per step scales with the frontier.

See Meyer and Sanders, "Delta-stepping: a parallelizable shortest path algorithm" (2003). A vertex whose distance
has decreased is active until its edges are relaxed. Each step relaxes only the bucket of vertices within `delta` of
the nearest active vertex, since the others will probably decrease again. Distances up to that nearest one are final.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypath.operators.graph.stored import StoredEdges
from tallypath.runtime.lineage import cut, checkpoint_with_metrics, release
from tallypath.runtime.sizing import (
    MIN_ROWS_PER_TASK,
    bind_to_session,
    create_loop_session,
)
from tallypath.sources.tables import create_local_table

# Default bucket width, in median edge weights. Some redundant relaxations are cheaper than extra steps.
BUCKET_EDGES = 4
# Minimum number of finalized rows that justifies a separate checkpoint.
MIN_SETTLED_ROWS = MIN_ROWS_PER_TASK
# Maps each side of a search to whether it traverses edges forwards (True) or backwards (False).
SIDES = {"distance": True, "remaining": False}


class MaxStepsExceededError(RuntimeError):
    """Raised when a search does not finish within its step limit."""


class DeltaSteppingSearch:
    """A delta-stepping search from `starts`, which maps one or both of the `SIDES` to a start vertex.

    `open` has a row for each vertex that is reached and not yet in `settled`, with its distance and active flag for
    each side. `settled` lists immutable checkpoints `(vertex, distance)`. All of these stay partitioned by vertex, so
    a step shuffles only the frontier to the edges and the candidate distances back.
    """

    def __init__(
        self, edges: StoredEdges, starts: Mapping[str, str], delta: int | None = None
    ):
        if edges.has_negative:
            raise ValueError("This search needs a graph without negative weights.")
        if delta is not None and delta < 1:
            raise ValueError("A bucket must be at least 1 wide.")
        self._edges = edges
        self._sides = list(starts)
        self._delta = delta or BUCKET_EDGES * edges.median_weight
        self.settled: list[DataFrame] = []
        self._settled_rows: list[int] = []
        self.steps = 0
        vertices = sorted(set(starts.values()))
        rows = [
            (vertex, *(0 if start == vertex else None for start in starts.values()))
            for vertex in vertices
        ]
        schema = ", ".join(["vertex string", *(f"{side} bigint" for side in starts)])
        seeds = create_local_table(
            create_loop_session(edges.spark, edges.buckets), rows, schema
        )
        seeds = seeds.selectExpr(
            "*", *(f"{side} IS NOT NULL AS {side}_active" for side in starts)
        )
        self._save(seeds.repartition(edges.buckets, "vertex"), 0)

    @property
    def radii(self) -> list[int | None]:
        """The distance of each side's nearest active vertex, or None for a side that has none."""
        return [self._measured[f"{side}_radius"] for side in self._sides]

    @property
    def meeting(self) -> int | None:
        """The minimum, over all vertices, of the sum of a vertex's distances on all sides."""
        return self._measured["meeting"]

    @property
    def reached(self) -> int:
        return self._measured["size"] + sum(self._settled_rows)

    def advance(self, below: int | None = None, max_steps: int | None = None) -> None:
        """Relax the nearest bucket of each side, keeping only candidate distances less than `below`."""
        if self.steps == max_steps:
            raise MaxStepsExceededError(
                f"The search has not ended within {max_steps} steps."
            )
        sides = self._sides
        radius = self.radii[0]
        previous = self.open
        in_bucket = {
            side: f"({side}_active AND {side} - {nearest} < {self._delta})"
            for side, nearest in zip(sides, self.radii)
        }
        stack_args = ", ".join(
            f"{SIDES[side]}, if({in_bucket[side]}, {side}, NULL)" for side in sides
        )
        frontier = previous.selectExpr(
            "vertex", f"stack({len(sides)}, {stack_args}) AS (forwards, sent)"
        ).dropna(subset="sent")
        expanded = self._edges.follow(frontier, self._measured["active"])
        pruned = expanded.filter(
            "weight IS NOT NULL" if below is None else f"sent + weight < {below}"
        )
        min_exprs = (
            F.expr(
                f"min(if(forwards = {SIDES[side]}, sent + weight, NULL)) AS {side}_offer"
            )
            for side in sides
        )
        candidates = pruned.groupBy(F.expr("head AS vertex")).agg(*min_exprs)

        still_active = (
            f"{side}_active AND NOT {in_bucket[side]} AS {side}_active"
            for side in sides
        )
        unsettled = self._less_settled(radius).selectExpr(
            "vertex", *sides, *still_active
        )
        for settled in self.settled:
            candidates = candidates.join(settled, "vertex", "left_anti")
        self._save(_merge_candidate_distances(unsettled, candidates, sides), radius)
        self.steps += 1
        release(previous)

    def distances(self) -> DataFrame:
        """Return `(vertex, distance)` for all vertices reached so far."""
        result = reduce(
            DataFrame.union, self.settled, self.open.select("vertex", "distance")
        )
        return bind_to_session(result, self._edges.spark)

    def release(self) -> None:
        release(self.open, *self.settled)

    def _save(self, df: DataFrame, radius: int) -> None:
        first_side = self._sides[0]
        radius_metrics = {
            f"{side}_radius": f"min(if({side}_active, {side}, NULL))"
            for side in self._sides
        }
        self.open, self._measured = checkpoint_with_metrics(
            df,
            size="count(*)",
            active=" + ".join(f"count_if({side}_active)" for side in self._sides),
            final=f"count_if(NOT {first_side}_active AND {first_side} <= {radius})",
            meeting=f"min({' + '.join(self._sides)})",
            **radius_metrics,
        )

    def _less_settled(self, radius: int) -> DataFrame:
        """Return the open rows. Once most are final, move those to `settled` to avoid checkpointing them every step.

        Settled tables of similar size are compacted into one, so their number stays logarithmic. In a bidirectional
        search every row stays open, since the other side may still reach it.
        """
        if len(self._sides) > 1 or self._measured["final"] < max(
            MIN_SETTLED_ROWS, self._measured["size"] / 2
        ):
            return self.open
        (side,), num_rows, to_compact = self._sides, self._measured["final"], []
        is_final = F.expr(f"NOT {side}_active AND {side} <= {radius}")
        while self.settled and self._settled_rows[-1] < 2 * num_rows:
            to_compact.append(self.settled.pop())
            num_rows += self._settled_rows.pop()
        compacted = reduce(
            DataFrame.union,
            to_compact,
            self.open.filter(is_final).select("vertex", side),
        )
        checkpointed, metrics = checkpoint_with_metrics(
            compacted.sortWithinPartitions("vertex"), size="count(*)"
        )
        self.settled.append(checkpointed)
        self._settled_rows.append(metrics["size"])
        release(*to_compact)
        return self.open.filter(~is_final)


def compute_distances_from(
    edges: StoredEdges,
    source: str,
    delta: int | None = None,
    max_steps: int | None = None,
) -> DataFrame:
    """Return `(vertex, distance)` for the vertices reachable from `source`, or no rows if it is not in the graph.

    `delta` affects performance, never the result. Raises `MaxStepsExceededError` after `max_steps` steps.
    """
    if not edges.known([source]):
        return create_local_table(edges.spark, [], "vertex string, distance bigint")
    search = DeltaSteppingSearch(edges, {"distance": source}, delta)
    try:
        while None not in search.radii:
            search.advance(max_steps=max_steps)
        return cut(search.distances())
    finally:
        search.release()


def bidirectional_search(
    edges: StoredEdges,
    source: str,
    target: str,
    delta: int | None = None,
    max_steps: int | None = None,
) -> DeltaSteppingSearch:
    """Search from both ends and return the finished search. Its `meeting` is the distance, or None if there is no path.

    Any undiscovered path passes through an active vertex of each side, so its length is at least the sum of the
    radii. The search stops as soon as that bound is no better than the best path found, or one side is exhausted.
    """
    search = DeltaSteppingSearch(
        edges, {"distance": source, "remaining": target}, delta
    )
    try:
        while None not in search.radii and (
            search.meeting is None or sum(search.radii) < search.meeting
        ):
            search.advance(search.meeting, max_steps)
        return search
    finally:
        search.release()


def _merge_candidate_distances(
    kept: DataFrame, candidates: DataFrame, sides: list[str]
) -> DataFrame:
    """Merge `candidates` into the open rows `kept`, activating a vertex only if its distance decreases.

    Both inputs are partitioned by vertex, and their union preserves that partitioning.
    """
    agg_exprs = []
    for side in sides:
        min_distance = f"least(min({side}), min({side}_offer))"
        is_active = f"coalesce(max({side}_active), false) OR {min_distance} IS DISTINCT FROM min({side})"
        agg_exprs += [
            F.expr(f"{min_distance} AS {side}"),
            F.expr(f"{is_active} AS {side}_active"),
        ]
    return (
        kept.unionByName(candidates, allowMissingColumns=True)
        .groupBy("vertex")
        .agg(*agg_exprs)
    )
