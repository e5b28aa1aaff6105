"""Path reconstruction in deep trees by binary lifting, using O(log depth) joins.

The depth of every vertex is known. Vertices whose depth is a multiple of two get a jump pointer two levels up, those
at a multiple of four get one four levels up, and so on, so each jump table is about half the size of the previous one.
A path is first traversed upwards in increasingly long jumps, then the gaps are filled with increasingly short ones.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypath.operators.joins import Lookup
from tallypath.runtime.lineage import materialize, materialize_with_cleanup


def paths_from_roots(
    trees: DataFrame, targets: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return `(*keys, vertex, path)` for each distinct row of `targets (*keys, vertex)` that exists in its tree.

    `trees` has the columns `(*keys, vertex, hops, predecessor)`, with roots at 0 hops. Paths run from root to target.
    """
    join_keys = [*keys, "vertex"]

    def jump_to_ancestors(
        jump_table: Lookup, visited: DataFrame, stride: int
    ) -> DataFrame:
        return jump_table.join(visited).selectExpr(
            *keys, "end", "ancestor AS vertex", f"hops - {stride} AS hops"
        )

    def reconstruct_paths() -> DataFrame:
        matched_targets = trees.join(
            targets.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        path_parts = [
            materialize(
                matched_targets.selectExpr(*keys, "vertex AS end", "vertex", "hops")
            )
        ]
        max_depth = path_parts[0].agg(F.max("hops")).first()[0] or 0
        pointers = trees.filter("hops > 0").selectExpr(
            *join_keys, "hops", "predecessor AS ancestor"
        )
        jump_tables = {}
        for stride in (2**power for power in range(max_depth.bit_length())):
            if stride > 1:
                doubled = (
                    jump_tables[stride // 2]
                    .renamed(*keys, "ancestor", "further")
                    .join(pointers.filter(f"hops % {stride} = 0"))
                )
                pointers = materialize(
                    doubled.selectExpr(*join_keys, "hops", "further AS ancestor")
                )
            jump_tables[stride] = Lookup(pointers.drop("hops"), *join_keys)
            path_parts.append(
                materialize(
                    jump_to_ancestors(
                        jump_tables[stride],
                        _union_all(path_parts).filter(
                            f"hops % {2 * stride} = {stride}"
                        ),
                        stride,
                    )
                )
            )
        for stride in sorted(jump_tables, reverse=True)[1:]:
            gap_starts = _union_all(path_parts).filter(
                f"hops > 0 AND hops % {2 * stride} = 0"
            )
            path_parts.append(
                materialize(jump_to_ancestors(jump_tables[stride], gap_starts, stride))
            )
        path = F.expr("sort_array(collect_list(struct(hops, vertex))).vertex")
        return (
            _union_all(path_parts)
            .groupBy(*keys, "end")
            .agg(path)
            .toDF(*join_keys, "path")
        )

    return materialize_with_cleanup(reconstruct_paths)


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
