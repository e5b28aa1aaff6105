"""A versioned Parquet table in which every commit adds a new, immutable directory."""

import math
import re
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallypath.operators.ordering import latest_per_key
from tallypath.runtime import files

COMMIT_MARKER = "_COMMITTED"
MAX_MERGES = 8
APPENDS_PER_FOLD = 8
# The optional number after the commit kind is how many versions the directory covers, ending at its own.
_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)-(full|append|merge)(\d*)-\w+")


class _Commit(NamedTuple):
    version: int
    kind: str
    path: str


class VersionedTable:
    """A single-writer table that supports merges if it has a `key`, and appends otherwise.

    A version becomes visible once its commit marker exists, so partial writes are ignored. Writing an
    existing version is a no-op, which makes batch replays idempotent. A merge writes only a delta; after
    `MAX_MERGES` deltas, the next merge compacts them into a full snapshot to keep reads fast.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self._casts = [
            f"cast({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in StructType.fromDDL(schema)
        ]
        self._complete: set[str] = set()

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        commits = self._commits()
        return commits[-1].version if commits else -1

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, which defaults to the latest."""
        return self._assemble(self._commits(version))

    def replace(self, df: DataFrame, version: int) -> None:
        """Replace the table's contents with `df` by committing a full snapshot."""
        self._commit(df.selectExpr(*self._casts), version, "full")

    def append(self, df: DataFrame, version: int) -> None:
        """Append `df` with tiered compaction: every 8th version compacts the previous 7, every 64th the previous 63, etc.

        Both the directories scanned per read and the rewrites per row are logarithmic in the number of versions.
        """
        if self.key:
            raise ValueError("A table with a key is changed by merging.")
        span = 1
        while version and version % (span * APPENDS_PER_FOLD) == 0:
            span *= APPENDS_PER_FOLD
        df = df.selectExpr(*self._casts)
        if to_compact := [
            c
            for c in self._commits()
            if c.kind == "append" and c.version > version - span
        ]:
            self._commit(self._assemble(to_compact).union(df), version, f"append{span}")
        else:
            self._commit(df, version, "append")

    def merge(
        self, changes_df: DataFrame, version: int, delete_if: str = "false"
    ) -> None:
        """Upsert `changes_df`, which must have one row per key, and delete the keys where `delete_if` is true."""
        if not self.key:
            raise ValueError("Only a table with a key can be merged into.")
        commits = self._commits()
        delta_df = changes_df.selectExpr(*self._casts, f"({delete_if}) AS _deleted")
        if sum(commit.kind == "merge" for commit in commits) < MAX_MERGES:
            self._commit(delta_df, version, "merge")
        else:
            self._commit(self._assemble(commits, delta_df), version, "full")

    def _commit(self, df: DataFrame, version: int, kind: str) -> None:
        if version > self.latest_version():
            commit_dir = f"{self.path}/v{version:012d}-{kind}-{uuid.uuid4().hex}"
            df.write.parquet(commit_dir)
            files.touch(self.spark, f"{commit_dir}/{COMMIT_MARKER}")

    def _commits(self, version: int | None = None) -> list[_Commit]:
        """List the latest full snapshot as of `version` and the commits after it, oldest first."""
        commits, min_covered_version = [], math.inf
        for name in reversed(files.list_child_names(self.spark, self.path)):
            match = _VERSION_FOLDER_PATTERN.fullmatch(name)
            if not match or (version is not None and int(match[1]) > version):
                continue
            if match[2] == "append" and int(match[1]) >= min_covered_version:
                continue
            if name in self._complete or files.exists(
                self.spark, f"{self.path}/{name}/{COMMIT_MARKER}"
            ):
                self._complete.add(name)
                commits.append(_Commit(int(match[1]), match[2], f"{self.path}/{name}"))
                if match[2] == "full":
                    break
                min_covered_version = int(match[1]) - int(match[3] or 1) + 1
        return commits[::-1]

    def _assemble(
        self, commits: list[_Commit], *pending_deltas: DataFrame
    ) -> DataFrame:
        base_df = self.spark.read.schema(self.schema).parquet(
            *(c.path for c in commits if c.kind != "merge")
        )
        reader = self.spark.read.schema(f"{self.schema}, _deleted boolean")
        deltas = [
            *(reader.parquet(c.path) for c in commits if c.kind == "merge"),
            *pending_deltas,
        ]
        if not deltas:
            return base_df
        changes_df = reduce(
            DataFrame.union,
            (df.selectExpr("*", f"{i} AS _order") for i, df in enumerate(deltas)),
        )
        latest_df = (
            latest_per_key(changes_df, self.key, ["_order"])
            if len(deltas) > 1
            else changes_df
        )
        unchanged_df = base_df.join(changes_df, self.key, "left_anti").select(
            *base_df.columns
        )
        return unchanged_df.union(
            latest_df.filter("NOT _deleted").select(*base_df.columns)
        )
