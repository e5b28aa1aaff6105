"""Streaming jobs that maintain shortest distances in a changing graph and answer path requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypath.functions.times import utc_day
from tallypath.jobs.graph import StoredDistances
from tallypath.operators.graph.network import Network
from tallypath.operators.graph.paths import (
    answer_requests,
    costs_from_starts,
    start_demand,
)
from tallypath.runtime.lineage import checkpoint_and_count
from tallypath.sources.versioned import VersionedTable
from tallypath.streaming.feeds import StreamJob


class ShortestDistancesJob(StreamJob):
    """Incrementally maintains `(vertex, distance)` from `source` in the graph `edges_df` as `edge_updates` arrive."""

    def __init__(
        self, spark: SparkSession, path: str, edges_df: DataFrame, source: str
    ):
        super().__init__(path)
        self.stored = StoredDistances(spark, path, source)
        self.stored.load(edges_df)

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.stored.apply(batch_df, version)

    def result(self) -> DataFrame:
        return self.stored.distances.read()


class PathRequestsJob(StreamJob):
    """Deduplicates a `path_requests` stream and answers each request against the static graph `edges_df`.

    Distances from each start vertex are persisted, so only new start vertices trigger a shortest-path search.
    """

    def __init__(self, spark: SparkSession, path: str, edges_df: DataFrame):
        super().__init__(path)
        self.network = Network(edges_df)
        self.searched = VersionedTable(
            spark, f"{path}/searched", "start_vertex string, vertex string, cost bigint"
        )
        self.answers = VersionedTable(
            spark,
            f"{path}/answers",
            "request_id bigint, requested_at timestamp, status string, distance bigint",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropDuplicates(["request_id"])

    def store(self, batch_df: DataFrame, version: int) -> None:
        known_starts_df = self.searched.read(version - 1).filter("cost = 0")
        new_starts_df, num_new_starts = checkpoint_and_count(
            start_demand(batch_df)
            .join(known_starts_df, "start_vertex", "left_anti")
            .join(
                self.network.vertices.toDF("start_vertex"), "start_vertex", "left_semi"
            )
        )
        if num_new_starts:
            self.searched.append(
                costs_from_starts(self.network, new_starts_df), version
            )
        self.answers.append(
            answer_requests(batch_df, self.network.vertices, self.searched.read()),
            version,
        )

    def result(self) -> DataFrame:
        """Return `(day, status, requests, total_distance, max_distance)`, aggregated by UTC day and status."""
        return (
            self.answers.read()
            .groupBy(utc_day("requested_at").alias("day"), "status")
            .agg(
                F.count("*").alias("requests"),
                F.sum("distance").alias("total_distance"),
                F.max("distance").alias("max_distance"),
            )
        )
