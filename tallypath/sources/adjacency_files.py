"""Parse and format adjacency lists with lines of the form `vertex=neighbour,weight;neighbour,weight`."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallypath.operators.joins import Lookup
from tallypath.operators.ordering import concat_in_order, collect_sorted_blocks
from tallypath.runtime.lineage import cut, checkpoint_with_metrics, release
from tallypath.sources.long_lines import RANGE_BYTES, scan_chunks

WEIGHT_PATTERN = r"\A[^,]*,([+-]?[0-9]+)(?:,|\z)"
RESERVED_PATTERN = r"[=;,\r\n]"


def parse_adjacency(lines_df: DataFrame) -> DataFrame:
    """Parse each `line` into one row per edge, adding `(malformed, entry_no, src, dst, weight)`.

    IDs are kept verbatim and weights must be 32-bit integers. Empty entries and extra comma-separated fields
    are skipped. A line without `=` or with any invalid weight produces a single `malformed` row; only these
    rows retain `line`. Blank lines and `vertex=` produce no rows.
    """
    passthrough_cols = [name for name in lines_df.columns if name != "line"]

    def parse_edge(entry: Column) -> Column:
        weight = (
            F.regexp_extract(entry, WEIGHT_PATTERN, 1).try_cast("int").cast("bigint")
        )
        return F.struct(
            F.substring_index(entry, ",", 1).alias("dst"), weight.alias("weight")
        )

    entries = F.array_remove(
        F.split(F.substr("line", F.instr("line", "=") + 1), ";"), ""
    )
    is_malformed = ~F.col("line").contains("=") | F.exists(
        "edges", lambda edge: edge["weight"].isNull()
    )
    return (
        lines_df.filter(F.col("line").rlike(r"\S"))
        .withColumn("edges", F.transform(entries, parse_edge))
        .withColumn("malformed", is_malformed)
        .selectExpr(
            *passthrough_cols,
            "if(malformed, line, NULL) AS line",
            "malformed",
            "if(malformed, NULL, substring_index(line, '=', 1)) AS src",
            "if(malformed, array(NULL), edges) AS edges",
        )
        .select("*", F.posexplode_outer("edges").alias("entry_no", "edge"))
        .filter("entry_no IS NOT NULL")
        .select(
            *passthrough_cols,
            "line",
            "entry_no",
            "src",
            "edge.dst",
            "edge.weight",
            "malformed",
        )
    )


def read_adjacency(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read a file or folder tree with `parse_adjacency`, adding each row's source `folder` and `file`.

    Lines longer than `range_bytes` are parsed in chunks across tasks, yielding the same edges and entry numbers.
    One invalid weight still invalidates the whole line, but its `malformed` row contains only the vertex and
    the first malformed chunk.
    """
    lines_df, chunks_df = scan_chunks(spark, path, ";", range_bytes)
    line_exprs = ["folder", "doc AS file", "text AS line"]
    if chunks_df is None:
        return parse_adjacency(lines_df.selectExpr(*line_exprs))
    chunks_df, metrics = checkpoint_with_metrics(
        chunks_df, partial="count_if(NOT (starts AND ends))"
    )
    parsed_df = parse_adjacency(
        lines_df.selectExpr(*line_exprs).union(
            chunks_df.filter("starts AND ends").selectExpr(*line_exprs)
        )
    )
    if not metrics["partial"]:
        return parsed_df
    return parsed_df.unionByName(
        _parse_chunks(
            chunks_df.filter("NOT (starts AND ends)").withColumnRenamed("doc", "file")
        )
    )


def select_valid_edges(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("NOT malformed").select("src", "dst", "weight")


def has_serializable_ids() -> Column:
    """Return a condition that is true when neither `src` nor `dst` contains a reserved delimiter."""
    return ~F.concat("src", "dst").rlike(RESERVED_PATTERN)


def format_adjacency(
    edges_df: DataFrame, neighbours_per_line: int | None = None
) -> DataFrame:
    """Format edges as `(src, neighbours, line)`, with neighbours in ascending order.

    Each vertex gets one line, unless `neighbours_per_line` splits high-degree vertices across multiple lines.
    Both layouts parse back to the same edges.
    """
    if neighbours_per_line is None:
        entry = F.concat_ws(",", "dst", "weight")
        adjacency_df = concat_in_order(
            edges_df, "src", ["dst", "weight"], entry, ";", "line", neighbours=F.lit(1)
        )
    else:
        adjacency_df = collect_sorted_blocks(
            edges_df, "src", ["dst", "weight"], neighbours_per_line, "entries"
        ).selectExpr(
            "src",
            "bigint(size(entries)) AS neighbours",
            "concat_ws(';', transform(entries, e -> concat(e.dst, ',', e.weight))) AS line",
        )
    return adjacency_df.withColumn("line", F.concat_ws("=", "src", "line"))


def _parse_chunks(chunks_df: DataFrame) -> DataFrame:
    """Parse lines split by `scan_chunks`. Windows process one metadata row per chunk, never its text or edges."""
    chunk_key = ["folder", "file", "range_no", "starts"]
    line_key = ["folder", "file", "begins"]
    file_window = Window.partitionBy("folder", "file").orderBy("range_no", "starts")
    line_window = Window.partitionBy(*line_key)
    metadata_lookup = Lookup(
        chunks_df.selectExpr(*chunk_key, "contains(text, '=') AS has_equals")
        .withColumn(
            "begins", F.max(F.expr("if(starts, range_no, NULL)")).over(file_window)
        )
        .withColumn(
            "named_in",
            F.min(F.expr("if(has_equals, range_no, NULL)")).over(line_window),
        ),
        *chunk_key,
    )
    annotated_df = metadata_lookup.join(chunks_df)
    # A vertex ID may contain the entry delimiter, so it can also be split across chunks.
    vertex_id_parts = F.expr(
        "sort_array(collect_list(struct(range_no, substring_index(text, '=', 1) AS part)))"
    )
    vertex_id = F.concat_ws("", vertex_id_parts["part"])
    vertex_lookup = Lookup(
        annotated_df.filter("range_no <= named_in")
        .groupBy(*line_key)
        .agg(vertex_id.alias("name")),
        *line_key,
    )
    entries_expr = "if(range_no = named_in, substr(text, instr(text, '=') + 1), text)"
    with_vertex_df = vertex_lookup.join(
        annotated_df.filter("named_in IS NULL OR range_no >= named_in"), "left"
    )
    chunk_lines_df = with_vertex_df.selectExpr(
        *line_key, "range_no", f"coalesce(name || '=' || {entries_expr}, text) AS line"
    )
    parsed_df = cut(parse_adjacency(chunk_lines_df))

    chunk_stats_df = parsed_df.groupBy(*line_key, "range_no").agg(
        F.count("*").alias("size"), F.max("malformed").alias("is_bad")
    )
    entry_offset = F.sum("size").over(line_window.orderBy("range_no")) - F.col("size")
    first_malformed_chunk = F.min(F.expr("if(is_bad, range_no, NULL)")).over(
        line_window
    )
    chunk_status_df = chunk_stats_df.select(
        *line_key,
        "range_no",
        entry_offset.alias("earlier"),
        first_malformed_chunk.alias("first_bad"),
    )
    filtered_df = (
        Lookup(chunk_status_df, *line_key, "range_no")
        .join(parsed_df)
        .filter("first_bad IS NULL OR range_no = first_bad")
    )
    release(metadata_lookup.rows, vertex_lookup.rows)
    renumbered_df = filtered_df.withColumn(
        "entry_no", F.expr("if(malformed, 0, int(earlier + entry_no))")
    )
    return renumbered_df.drop("begins", "range_no", "earlier", "first_bad")
