"""Jobs that load, export and maintain graphs and their distance tables."""

from pyspark.sql import DataFrame, SparkSession

from tallypath.operators.graph.distances import (
    DISTANCE_LABELS,
    reached_distances,
    shortest_distance,
)
from tallypath.operators.graph.edges import (
    VALID_EDGE_CONDITION,
    deduplicate_edges,
    filter_valid_edges,
    distinct_vertices,
)
from tallypath.operators.graph.network import Network
from tallypath.operators.graph.regional import RegionalGraph
from tallypath.operators.graph.regions import partition_graph
from tallypath.operators.graph.stored import StoredEdges
from tallypath.operators.graph.updates import (
    VALID_UPDATE_CONDITION,
    EDGE_KEY,
    get_edge_changes,
    repair_distances,
)
from tallypath.operators.joins import Lookup
from tallypath.runtime import files
from tallypath.runtime.lineage import cut, materialize_with_cleanup, release
from tallypath.sources import adjacency_files
from tallypath.sources.tables import SCHEMAS, write_table
from tallypath.sources.versioned import VersionedTable


def read_edges(
    spark: SparkSession, graph_path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read `(src, dst, weight)` edges from adjacency-list text.

    Malformed lines are written to `quarantine_path`. If it is not set, the job fails and reports one malformed line.
    """
    parsed_df = cut(adjacency_files.read_adjacency(spark, graph_path))
    malformed_df = parsed_df.filter("malformed").select("folder", "file", "line")
    if quarantine_path is not None:
        write_table(malformed_df, quarantine_path)
    elif malformed_row := malformed_df.first():
        raise ValueError(
            f"Malformed adjacency line in {malformed_row.file}: {malformed_row.line!r}"
        )
    return adjacency_files.select_valid_edges(parsed_df)


def shortest_distance_from_file(
    spark: SparkSession,
    graph_path: str,
    start: str,
    end: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Return the shortest distance as `(source, target, distance)` over the edges loaded by `read_edges`.

    Raises `NegativeCycleError` if a negative-weight cycle is reachable from `start`.
    """
    return shortest_distance(read_edges(spark, graph_path, quarantine_path), start, end)


def store_graph(
    spark: SparkSession, graph_path: str, path: str, quarantine_path: str | None = None
) -> StoredEdges:
    """Parse adjacency-list text and store the edges in the new directory `path` for reuse across searches."""
    files.raise_if_exists(spark, path)
    return StoredEdges.write(read_edges(spark, graph_path, quarantine_path), path)


def load_adjacency(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Parse `(line_id, line)` rows, write the edges to a table and quarantine malformed lines.

    Returns the stored edges plus one `malformed` row per quarantined line.
    """
    parsed_df = cut(adjacency_files.parse_adjacency(lines))
    write_table(
        parsed_df.filter("NOT malformed").select(
            "line_id", "entry_no", "src", "dst", "weight"
        ),
        table_path,
    )
    write_table(
        parsed_df.filter("malformed").select("line_id", "line"), quarantine_path
    )
    return parsed_df.drop("line")


def export_adjacency(
    raw_edges: DataFrame,
    output_path: str,
    quarantine_path: str,
    neighbours_per_line: int | None = None,
) -> DataFrame:
    """Write a road network as adjacency-list text, and return the lines as `(src, neighbours, line)`.

    Invalid edges, and edges whose ids contain one of the format's delimiters, are written to `quarantine_path`.
    """
    validated_df = raw_edges.selectExpr(
        "*", f"{VALID_EDGE_CONDITION} AS is_road"
    ).withColumn("is_writable", adjacency_files.has_serializable_ids())
    rejected_df = validated_df.filter("NOT (is_road AND is_writable)")
    edges = deduplicate_edges(filter_valid_edges(validated_df.filter("is_writable")))
    lines = cut(adjacency_files.format_adjacency(edges, neighbours_per_line))
    lines.select("line").write.text(output_path)
    write_table(
        rejected_df.selectExpr(
            *raw_edges.columns, "if(is_road, 'unwritable', 'invalid') AS reason"
        ),
        quarantine_path,
    )
    return lines


class StoredRegions:
    """A graph split into balanced regions under `path`: a vertex table and an edge table partitioned by region."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write(self, edges: DataFrame, num_regions: int = 16) -> None:
        """Partition `edges` with `partition_graph` and write them all, including duplicates. Fails if `path` exists."""
        files.raise_if_exists(self.spark, self.path)
        vertices = write_table(
            partition_graph(edges, num_regions), f"{self.path}/vertices", "vertex"
        )
        region_lookup = Lookup(
            vertices.selectExpr("vertex AS src", "region AS src_region"), "src"
        )
        edges_with_regions = region_lookup.join(
            edges.selectExpr("src", "dst", "bigint(weight) AS weight")
        )
        edges_with_regions = (
            region_lookup.renamed("dst", "dst_region")
            .join(edges_with_regions)
            .hint("rebalance", "src_region")
        )
        edges_with_regions.write.partitionBy("src_region").parquet(f"{self.path}/edges")
        release(region_lookup.rows)

    def vertices(self) -> DataFrame:
        """Read the vertex table produced by `partition_graph`."""
        return self.spark.read.parquet(f"{self.path}/vertices")

    def edges(self, region: int | None = None) -> DataFrame:
        """Read the edges with both endpoints' regions. If `region` is set, scan only that `src_region` partition."""
        schema = "src string, dst string, weight bigint, dst_region int, src_region int"
        df = self.spark.read.schema(schema).parquet(f"{self.path}/edges")
        return df if region is None else df.filter(df.src_region == region)

    def distances(self, source: str) -> DataFrame:
        """Return `(vertex, region, distance)` for every vertex. Regions too large for one task are split by `place`."""
        locations = self.vertices().selectExpr(
            "vertex", "array(region, place) AS place"
        )
        regional_graph = RegionalGraph(
            Network(self.edges().select("src", "dst", "weight")), locations
        )
        try:
            return (
                self.vertices()
                .select("vertex", "region")
                .join(regional_graph.distances(source), "vertex", "left")
            )
        finally:
            regional_graph.release()


class ResumableSearch:
    """A single-source shortest-distance search that checkpoints under `path` so that a later run can resume it.

    Each directory belongs to one search: a different source is rejected, and the edges must not change between runs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        schema = "vertex string, distance bigint"
        self.progress = VersionedTable(
            spark, f"{path}/progress", f"{schema}, active boolean"
        )
        self.distances = VersionedTable(spark, f"{path}/distances", schema)

    def run(
        self,
        edges: DataFrame,
        source: str,
        max_saves: int | None = None,
        steps_per_save: int = 6,
    ) -> bool:
        """Resume from the last complete checkpoint, stopping early after `max_saves` more checkpoints.

        Returns whether the search has finished, in which case `distances` contains every vertex.
        """
        files.claim_folder(self.spark, self.path, source=source)
        if self.distances.latest_version() >= 0:
            return True
        network = Network(edges)
        last_version = self.progress.latest_version()
        state = (
            self.progress.read()
            if last_version >= 0
            else network.seeds({"distance": source})
        )
        for num_saves, progress in enumerate(
            network.searching(state, DISTANCE_LABELS, steps_per_save=steps_per_save),
            start=1,
        ):
            self.progress.replace(progress.state, last_version + num_saves)
            if num_saves == max_saves:
                return False
        self.distances.replace(
            network.vertices.join(progress.state, "vertex", "left"), 0
        )
        return True


class StoredLinks:
    """A versioned road network with one row per edge, maintained by upserting updates.

    A deleted edge is kept as a tombstone with a null weight, so late or duplicate updates have no effect.
    Version 0 is the initial load.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "src string, dst string, weight bigint, update_id bigint, changed_at timestamp"
        self.links = VersionedTable(spark, f"{path}/links", schema, EDGE_KEY)
        self.rejected = VersionedTable(
            spark, f"{path}/rejected", SCHEMAS["edge_updates"], ["update_id"]
        )

    def load(self, edges: DataFrame) -> None:
        self.links.replace(
            deduplicate_edges(edges).selectExpr(
                "*", "NULL AS update_id", "NULL AS changed_at"
            ),
            0,
        )

    def apply(self, updates: DataFrame, version: int | None = None) -> DataFrame:
        """Merge `updates` as `version` (by default the next one) and return the result of `get_edge_changes`."""
        if version is None:
            version = self.links.latest_version() + 1
        changes = cut(get_edge_changes(self.links.read(version - 1), updates))
        self.rejected.merge(
            updates.filter(f"NOT ({VALID_UPDATE_CONDITION})").distinct(), version
        )
        self.links.merge(changes, version)
        return changes

    def edges(self, version: int | None = None) -> DataFrame:
        """Return `(src, dst, weight, update_id)` for all edges, excluding tombstones."""
        return self.links.read(version).filter("weight IS NOT NULL").drop("changed_at")


class StoredDistances:
    """A `StoredLinks` network and its single-source distances, updated incrementally after each batch of updates.

    Only distances that the updates can affect are recomputed, and only those that changed are
    written. A directory that holds distances from a different source is rejected.
    """

    def __init__(self, spark: SparkSession, path: str, source: str):
        files.claim_folder(spark, path, source=source)
        self.source = source
        self.network = StoredLinks(spark, path)
        self.distances = VersionedTable(
            spark, f"{path}/distances", "vertex string, distance bigint", ["vertex"]
        )

    def load(self, edges: DataFrame) -> None:
        """Write the network and its distances as version 0, unless an earlier run already did."""
        self.network.load(edges)
        if self.distances.latest_version() < 0:
            self.distances.replace(reached_distances(edges, self.source), 0)

    def apply(self, updates: DataFrame, version: int | None = None) -> None:
        """Merge `updates`, then upsert or delete the affected distances, as `version` (by default the next one)."""
        if version is None:
            version = self.distances.latest_version() + 1
        changes = self.network.apply(updates, version)
        old_distances = self.distances.read(version - 1)
        edges = self.network.edges(version).drop("update_id")
        new_distances = materialize_with_cleanup(
            lambda: repair_distances(old_distances, edges, changes, self.source)
        )
        joined_df = new_distances.join(
            old_distances.toDF("vertex", "old_distance"), "vertex", "full"
        )
        changed_distances = joined_df.filter("distance IS DISTINCT FROM old_distance")
        self.distances.merge(changed_distances, version, delete_if="distance IS NULL")
        release(new_distances, changes)

    def changes_since(self, version: int) -> DataFrame:
        """Return `(vertex, old_distance, new_distance, changed)` for each vertex in `version` or the latest version."""
        return (
            distinct_vertices(self.network.edges(version).union(self.network.edges()))
            .join(
                self.distances.read(version).toDF("vertex", "old_distance"),
                "vertex",
                "left",
            )
            .join(
                self.distances.read().toDF("vertex", "new_distance"), "vertex", "left"
            )
            .selectExpr("*", "old_distance IS DISTINCT FROM new_distance AS changed")
        )
