"""A Spark data source that streams each keyword's line block by block, without holding the full line in memory.

Each task attempt writes its own file to a staging directory next to the output. Spark reports one successful
attempt per partition and only those files are committed, so task retries do not produce duplicates.
"""

import posixpath
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from tallypath.runtime.files import resolve_arrow_path

BUFFER_BYTES = 1024**2
# Object stores implement a move as a slow copy, so the commit moves files in parallel.
PARALLEL_MOVES = 16


@dataclass
class StagedFile(WriterCommitMessage):
    name: str


class IndexSink(DataSource):
    """Sink for `(keyword, postings)` rows. Each keyword's blocks must be contiguous and sorted in one partition.

    The path must be qualified with a scheme that PyArrow supports.
    """

    @classmethod
    def name(cls) -> str:
        return "keyword_index"

    def writer(self, schema: StructType, overwrite: bool) -> "IndexWriter":
        if overwrite:
            raise ValueError("An index is never overwritten.")
        return IndexWriter(self.options["path"])


class IndexWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path
        self.staging = f"{posixpath.dirname(path)}/_staging-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedFile:
        (fs, staging_dir), file_name, prev_keyword = (
            resolve_arrow_path(self.staging),
            uuid.uuid4().hex,
            None,
        )
        fs.create_dir(staging_dir)
        with fs.open_output_stream(
            f"{staging_dir}/{file_name}", buffer_size=BUFFER_BYTES
        ) as out:
            for batch in iterator:
                for keyword, postings in zip(
                    batch["keyword"].cast(pa.binary()).to_pylist(), batch["postings"]
                ):
                    line_prefix = (
                        keyword + b"\t"
                        if prev_keyword is None
                        else b"\n" + keyword + b"\t"
                    )
                    out.write(b" " if keyword == prev_keyword else line_prefix)
                    out.write(postings.as_buffer())
                    prev_keyword = keyword
            out.write(b"" if prev_keyword is None else b"\n")
        return StagedFile(file_name)

    def commit(self, messages: list[StagedFile]) -> None:
        """Move the reported files to the output, write `_SUCCESS` and delete files staged by other attempts."""
        (fs, staging_dir), (_, output_dir) = resolve_arrow_path(
            self.staging
        ), resolve_arrow_path(self.path)
        if fs.get_file_info(output_dir).type != FileType.NotFound:
            raise FileExistsError(f"The output folder {self.path} already exists.")
        fs.create_dir(output_dir)

        def move_to_output(part_number: int, staged_file: StagedFile) -> None:
            fs.move(
                f"{staging_dir}/{staged_file.name}",
                f"{output_dir}/part-{part_number:05}.txt",
            )

        with ThreadPoolExecutor(PARALLEL_MOVES) as pool:
            list(pool.map(move_to_output, range(len(messages)), messages))
        fs.open_output_stream(f"{output_dir}/_SUCCESS").close()
        self._discard_staging()

    def abort(self, messages: list[StagedFile | None]) -> None:
        """Delete the staging directory so the job can be rerun without manual cleanup."""
        self._discard_staging()

    def _discard_staging(self) -> None:
        fs, staging_dir = resolve_arrow_path(self.staging)
        with suppress(FileNotFoundError):
            fs.delete_dir(staging_dir)
