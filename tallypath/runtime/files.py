"""File system utilities for HDFS, object store and local paths."""

import hashlib
import re
from urllib.parse import quote

from pyarrow import ArrowException, fs
from pyspark.sql import DataFrame, SparkSession

# Maps Hadoop URI schemes to their PyArrow equivalents where the two differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, with its scheme and without a trailing slash."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def raise_if_exists(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"The output folder {path} already exists.")


def to_arrow_uri(path: str) -> str:
    """Convert a path returned by `qualify_path` to a PyArrow URI."""
    scheme, authority, uri_path = re.fullmatch(
        r"([^:/]+):(//[^/]*)?(.*)", path, re.DOTALL
    ).groups()
    return f"{ARROW_SCHEMES.get(scheme, scheme)}:{authority or '//'}{quote(uri_path)}"


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a qualified path. Python tasks cannot use the Hadoop API."""
    return fs.FileSystem.from_uri(to_arrow_uri(path))


def opens_in_tasks(spark: SparkSession, path: str) -> bool:
    """Check whether PyArrow can access the file system of `path` with its own libraries and credentials."""
    try:
        filesystem, arrow_path = resolve_arrow_path(qualify_path(spark, path))
        filesystem.get_file_info(arrow_path)
    except (ArrowException, OSError):
        return False
    return True


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of `folder`, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def list_input_files(scan: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Return `(uri)` for each input file of `scan`. The listing stays in the JVM, where it is already in memory."""
    spark = session or scan.sparkSession
    jvm = scan.sparkSession._jvm
    uris = jvm.scala.Predef.genericWrapArray(scan._jdf.inputFiles()).toList()
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    # Strip an empty URI authority to match `qualify_path`.
    return DataFrame(uri_dataset.toDF(), spark).selectExpr(
        "regexp_replace(value, '^([^/]*:)///', '$1/') AS uri"
    )


def get_total_bytes(spark: SparkSession, path: str) -> int:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file; fail if it exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; fail if it exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def claim_folder(spark: SparkSession, folder: str, **settings) -> None:
    """Record a hash of the job's settings as a marker file in `folder`; fail if a different marker exists."""
    marker = f"_SETTINGS-{hashlib.sha256(repr(sorted(settings.items())).encode()).hexdigest()}"
    existing_markers = [
        name
        for name in list_child_names(spark, folder)
        if name.startswith("_SETTINGS-")
    ]
    if not existing_markers:
        touch(spark, f"{folder}/{marker}")
    elif existing_markers != [marker]:
        raise ValueError(f"{folder} holds a run with another {' or '.join(settings)}.")
