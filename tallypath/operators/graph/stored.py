"""Graph edges stored as a bucketed table, which later searches in any session can read without a shuffle."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypath.runtime import files
from tallypath.runtime.buckets import read_bucketed_table, write_bucketed_table
from tallypath.runtime.lineage import checkpoint_with_metrics, release
from tallypath.runtime.sizing import choose_partition_count

MIN_HUB_EDGES = 256
LANES_PER_BUCKET = 2
# With more frontier vertices per bucket than this, bucket pruning would skip hardly any bucket.
LISTED_PER_BUCKET = 4
# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000

ARC_SCHEMA = "tail string, head string, weight bigint"
HUB_SCHEMA = "vertex string, forwards boolean, lanes bigint"
# The bucket key combines the direction, the salt (`lane`) and the vertex, as in `>0:depot`.
TAIL_KEY_EXPR = "concat(if(forwards, '>', '<'), lane, ':', vertex) AS tail"


class StoredEdges:
    """The edges that `write` stored under `path`, each keyed once by its source and once by its destination.

    A vertex's edges in one direction are contiguous within one bucket. The edges of a hub, which would fill more than
    half a bucket, are salted across buckets. There are fewer than two hubs per bucket, so the hub list is broadcast.
    """

    def __init__(self, spark: SparkSession, path: str):
        layout = json.loads(files.read_text_file(spark, f"{path}/layout.json"))
        self.spark = spark
        self.buckets = layout["buckets"]
        self.size = layout["size"]
        self.has_negative = layout["has_negative"]
        self.median_weight = layout["median_weight"]
        self._arcs = read_bucketed_table(
            spark, f"{path}/arcs", ARC_SCHEMA, ["tail"], self.buckets
        )
        self._hubs = (
            spark.read.schema(HUB_SCHEMA).parquet(f"{path}/hubs")
            if layout["hubs"]
            else None
        )

    @classmethod
    def write(
        cls, edges: DataFrame, path: str, buckets: int | None = None
    ) -> "StoredEdges":
        """Write `(src, dst, weight)` rows, including parallel edges, to the new directory `path`.

        The layout file is written last, so a partially written directory cannot be opened.
        """
        spark = edges.sparkSession
        files.raise_if_exists(spark, path)
        checkpointed, layout = checkpoint_with_metrics(
            edges.selectExpr("src", "dst", "bigint(weight) AS weight"),
            size="count(*)",
            has_negative="count_if(weight < 0) > 0",
            median_weight="coalesce(percentile_approx(if(weight > 0, weight, NULL), 0.5, 100), 1)",
        )
        buckets = buckets or min(
            MAX_BUCKETS, choose_partition_count(spark, 2 * layout["size"])
        )
        edges_per_salt = max(
            MIN_HUB_EDGES, 2 * layout["size"] // (LANES_PER_BUCKET * buckets)
        )
        arcs = checkpointed.selectExpr(
            "stack(2, src, true, dst, dst, false, src) AS (vertex, forwards, head)",
            "weight",
        )
        salt_counts = arcs.groupBy("vertex", "forwards").agg(
            F.expr(f"ceil(count(*) / {edges_per_salt}) AS lanes")
        )
        salt_counts.filter("lanes > 1").write.parquet(f"{path}/hubs")
        hubs = spark.read.schema(HUB_SCHEMA).parquet(f"{path}/hubs")
        # Adding the partition ID also spreads parallel edges, and is stable across task retries.
        salt = F.expr(
            "pmod(bigint(hash(head)) + spark_partition_id(), coalesce(lanes, 1))"
        )
        salted = arcs.join(
            F.broadcast(hubs), ["vertex", "forwards"], "left"
        ).withColumn("lane", salt)
        keyed = salted.selectExpr(TAIL_KEY_EXPR, "head", "weight").repartition(
            buckets, "tail"
        )
        write_bucketed_table(keyed, f"{path}/arcs", ["tail"], buckets)
        release(checkpointed)
        files.write_text_file(
            spark,
            f"{path}/layout.json",
            json.dumps({**layout, "buckets": buckets, "hubs": hubs.count()}),
        )
        return cls(spark, path)

    @property
    def edges(self) -> DataFrame:
        """All edges as `(src, dst, weight)`."""
        forward_arcs = self._arcs.filter(F.col("tail").startswith(">"))
        return forward_arcs.selectExpr(
            "substr(tail, instr(tail, ':') + 1) AS src", "head AS dst", "weight"
        )

    def follow(self, frontier: DataFrame, size: int | None = None) -> DataFrame:
        """Join `frontier (vertex, forwards, ...)` to its edges in that direction, adding `head` and `weight`.

        Only the frontier is shuffled. The keys of a small frontier are also collected and pushed down as a filter to
        prune buckets and row groups. The frontier is read twice, unless its `size` is known to be large.
        """
        salted = frontier.withColumn("lane", F.lit(0))
        if self._hubs is not None:
            with_salt_counts = frontier.join(
                F.broadcast(self._hubs), ["vertex", "forwards"], "left"
            )
            salted = with_salt_counts.withColumn(
                "lane", F.expr("explode(sequence(0, coalesce(lanes, 1) - 1))")
            )
        keyed = salted.selectExpr(*frontier.columns, TAIL_KEY_EXPR)
        arcs = self._arcs
        max_keys = LISTED_PER_BUCKET * self.buckets
        if (size or 0) <= max_keys and len(
            key_rows := keyed.select("tail").take(max_keys + 1)
        ) <= max_keys:
            arcs = arcs.filter(F.col("tail").isin([row.tail for row in key_rows]))
        build_side = keyed.repartition(self.buckets, "tail").hint("shuffle_hash")
        return build_side.join(arcs, "tail").select(*frontier.columns, "head", "weight")

    def known(self, names: Sequence[str]) -> set[str]:
        """Return the subset of `names` that are vertices of the graph. Intended for short lists."""
        requested = self.spark.range(1).select(
            F.explode(F.lit(list(names))).alias("vertex")
        )
        incident_edges = self.follow(
            requested.selectExpr("vertex", "explode(array(true, false)) AS forwards")
        )
        return {
            row.vertex for row in incident_edges.select("vertex").distinct().collect()
        }
