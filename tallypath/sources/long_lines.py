"""Read text files whose lines may be too long for one task, such as the adjacency list of a high-degree vertex.

Spark's text reader supports only one record delimiter. Splitting on newlines cannot break up a long line, and
splitting on the entry separator cannot break up a file of single-entry lines. Large files are therefore read in
byte ranges that end at a nearby line break if there is one, and after an entry otherwise.
"""

import re
from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypath.runtime import files
from tallypath.runtime.files import resolve_arrow_path
from tallypath.runtime.lineage import checkpoint_and_count
from tallypath.runtime.sizing import get_shuffle_partitions
from tallypath.sources.corpus_files import file_name_columns, scan_lines

RANGE_BYTES = 4 * 1024**2
RANGES_PER_TASK = 32
PROBE_BYTES = 64 * 1024
# Spark decompresses files with these extensions, so they cannot be read by byte range.
COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()

CHUNK_SCHEMA = "folder string, doc string, range_no bigint, starts boolean, ends boolean, text binary"


def scan_chunks(
    spark: SparkSession, path: str, separator: str, range_bytes: int = RANGE_BYTES
) -> tuple[DataFrame, DataFrame | None]:
    """Return `scan_lines` rows for the small files under `path`, and chunks for the large files (None if absent).

    Chunks are `(folder, doc, range_no, starts, ends, text)`. A line shorter than `range_bytes` is always one chunk,
    with both `starts` and `ends` set. A longer line may be split after any `separator`, into one chunk per range.
    Compressed files are treated as small, as are all files on a file system that only Spark can access.
    """
    if files.get_total_bytes(spark, path) <= range_bytes or not files.opens_in_tasks(
        spark, path
    ):
        return scan_lines(spark, path), None
    is_large = (F.col("_metadata.file_size") > range_bytes) & ~F.col(
        "_metadata.file_name"
    ).rlike(COMPRESSED_FILE_PATTERN)
    large_files_df = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True
    ).filter(is_large)
    range_no = F.expr(
        f"explode(sequence(0, (length - 1) div {range_bytes})) AS range_no"
    )
    ranges_df = large_files_df.select(
        *file_name_columns(spark, path),
        F.col("_metadata.file_path").alias("uri"),
        range_no,
    )
    ranges_df, num_ranges = checkpoint_and_count(
        ranges_df.filter("left(doc, 1) NOT IN ('_', '.')")
    )

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fs, file_path = resolve_arrow_path(unquote(row.pop("uri")))
                with fs.open_input_file(file_path) as source:
                    chunks = _read_range_chunks(
                        source,
                        row["range_no"] * range_bytes,
                        range_bytes,
                        separator.encode(),
                    )
                metadata = {
                    column: pa.repeat(value, len(chunks["text"]))
                    for column, value in row.items()
                }
                yield pa.record_batch(metadata | chunks)

    if not num_ranges:
        return scan_lines(spark, path), None
    num_partitions = min(
        num_ranges, max(get_shuffle_partitions(spark), num_ranges // RANGES_PER_TASK)
    )
    chunks_df = ranges_df.repartition(num_partitions).mapInArrow(
        read_ranges, CHUNK_SCHEMA
    )
    return scan_lines(spark, path, ~is_large), chunks_df.withColumn(
        "text", F.col("text").cast("string")
    )


def _read_range_chunks(
    source: pa.NativeFile, start: int, size: int, separator: bytes
) -> dict:
    """Read one byte range into chunk columns. Adjacent ranges independently compute the same shared boundary."""
    (begin, starts_line), (end, ends_line) = (
        _find_range_boundary(source, pos, size, separator)
        for pos in (start, start + size)
    )
    content = source.read_at(end - begin, begin)
    chunks = (content if begin else content.removeprefix(BYTE_ORDER_MARK)).splitlines()
    indices = np.arange(len(chunks))
    return {
        "starts": (indices > 0) | starts_line,
        "ends": (indices < len(chunks) - 1) | ends_line,
        "text": pa.array(chunks, pa.binary()),
    }


def _find_range_boundary(
    source: pa.NativeFile, start: int, lookahead: int, separator: bytes
) -> tuple[int, bool]:
    """Return the actual range boundary for the nominal offset `start`, and whether it is the start of a line."""
    if start == 0:
        return 0, True
    line_break = re.compile(rb"[\r\n]")
    any_delimiter = re.compile(rb"[\r\n]|" + re.escape(separator))
    for pattern, end in (
        (line_break, min(start + lookahead, source.size())),
        (any_delimiter, source.size()),
    ):
        for offset in range(start, end, PROBE_BYTES):
            if match := pattern.search(
                source.read_at(min(PROBE_BYTES, end - offset), offset)
            ):
                return offset + match.end(), match[0] != separator
        if end == source.size():
            break
    return source.size(), True
