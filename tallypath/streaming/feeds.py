"""A file stream source and a base class for streaming jobs that write to versioned tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallypath.runtime.lineage import cut, release
from tallypath.sources.tables import SCHEMAS


def read_input_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in `input_dir`, using the declared schema of `table`."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_dir)


class StreamJob(ABC):
    """A streaming job that commits its micro-batches as versions 1, 2, ... of the tables under `path`.

    Spark may replay a batch after a restart, always with the same batch ID and rows. Committed versions
    are not rewritten, which gives exactly-once semantics. Data can arrive arbitrarily late, so there is
    no watermark and late rows are never dropped.
    """

    def __init__(self, path: str):
        self.path = path

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, version: int) -> None:
        """Write one micro-batch of new and updated rows from `prepare`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or restart the job; `trigger` is passed to `DataStreamWriter.trigger`."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/stream")
            .foreachBatch(self._run_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even if this version is already committed: streaming state only advances on a fully computed batch.
        materialized_df = cut(batch_df)
        self.store(materialized_df, batch_id + 1)
        release(materialized_df)
