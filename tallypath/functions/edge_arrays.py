"""Bellman-Ford edge relaxation for one graph region, run to convergence inside a single task."""

from typing import NamedTuple

import numpy as np

UNREACHED = np.iinfo(np.int64).max
MAX_DISTANCE = 2**62


class RelaxationResult(NamedTuple):
    """The origin node of each node's shortest path. `origins` is invalid if `on_cycle` flags any node."""

    origins: np.ndarray
    on_cycle: np.ndarray


class EdgeArrays(NamedTuple):
    """Edges in CSR format: `starts[i]:starts[i + 1]` selects node `i`'s outgoing edges in `heads` and `weights`."""

    starts: np.ndarray
    heads: np.ndarray
    weights: np.ndarray

    def relax(
        self, distances: np.ndarray, frontier: np.ndarray, budget: int = UNREACHED
    ) -> RelaxationResult:
        """Update `distances` in place, starting from `frontier`, until they converge or a negative cycle is detected.

        Each node records the predecessor that last improved its distance. Predecessor pointers form a cycle only on
        a negative cycle, and always do so eventually, so they are checked each time the iteration count doubles.
        Candidate distances above `budget` are ignored.
        """
        predecessors = np.full(len(distances), -1)
        iteration = 0
        next_check = 64
        while len(frontier):
            out_degrees = self.starts[frontier + 1] - self.starts[frontier]
            src = np.repeat(frontier, out_degrees)
            edge_idx = np.arange(len(src)) + np.repeat(
                self.starts[frontier] - np.cumsum(out_degrees) + out_degrees,
                out_degrees,
            )
            dst = self.heads[edge_idx]
            candidates = distances[src] + self.weights[edge_idx]
            if np.abs(candidates).max(initial=0) >= MAX_DISTANCE:
                raise OverflowError("A distance needs more than 62 bits.")
            is_shorter = (candidates < distances[dst]) & (candidates <= budget)
            np.minimum.at(distances, dst[is_shorter], candidates[is_shorter])
            is_best = is_shorter & (candidates == distances[dst])
            predecessors[dst[is_best]] = src[is_best]
            frontier = np.unique(dst[is_best])
            iteration = iteration + 1
            if iteration == next_check:
                next_check *= 2
                if _trace_roots(predecessors).on_cycle.any():
                    break
        return _trace_roots(predecessors)


def _trace_roots(predecessors: np.ndarray) -> RelaxationResult:
    """Find each node's root by pointer doubling. A predecessor chain with no root leads into a cycle."""
    roots = np.where(predecessors < 0, np.arange(len(predecessors)), predecessors)
    for _ in range(len(predecessors).bit_length()):
        roots = roots[roots]
    on_cycle = np.zeros(len(predecessors), bool)
    on_cycle[roots] = predecessors[roots] >= 0
    return RelaxationResult(roots, on_cycle)
