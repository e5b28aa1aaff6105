"""Streaming jobs that maintain keyword tables from corpus lines and document revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypath.functions.times import utc_day
from tallypath.jobs.text import StoredIndex
from tallypath.operators.text.index import Keywords, keyword_counts
from tallypath.operators.text.keyword_reports import explode_keyword_hits
from tallypath.sources.versioned import VersionedTable
from tallypath.streaming.feeds import StreamJob


class KeywordCountsJob(StreamJob):
    """Maintains `(keyword, doc, n)` counts over a `corpus_lines` stream. Each batch upserts only changed counts."""

    def __init__(self, spark: SparkSession, path: str, keywords: Keywords):
        super().__init__(path)
        self.keywords = keywords
        schema = "keyword string, doc string, n bigint"
        self.counts = VersionedTable(
            spark, f"{path}/counts", schema, ["keyword", "doc"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return keyword_counts(stream_df, self.keywords)

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.counts.merge(batch_df, version)

    def result(self) -> DataFrame:
        return self.counts.read()


class IncrementalIndexJob(StreamJob):
    """Maintains `(keyword, folder, doc, n, revision_id)` for each file's latest text in a `doc_revisions` stream."""

    def __init__(self, spark: SparkSession, path: str, keywords: Keywords):
        super().__init__(path)
        self.index = StoredIndex(spark, path, keywords)

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.index.apply(batch_df, version)

    def result(self) -> DataFrame:
        return self.index.counts.read()


class KeywordTrendsJob(StreamJob):
    """Aggregates keyword mentions in a `doc_revisions` stream into `(window_start, keyword, revisions, hits)`.

    Windows span `window_days` full UTC days and slide by one day. Deletions are excluded; every other
    revision is counted once, even if it is late, duplicated or superseded.
    """

    def __init__(
        self, spark: SparkSession, path: str, keywords: Keywords, window_days: int = 7
    ):
        super().__init__(path)
        self.keywords = keywords
        self.window_days = window_days
        schema = "window_start date, keyword string, revisions bigint, hits bigint"
        self.trends = VersionedTable(
            spark, f"{path}/trends", schema, ["window_start", "keyword"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        texts_df = (
            stream_df.filter("NOT deleted")
            .dropDuplicates(["revision_id"])
            .selectExpr("changed_at", "body AS text")
        )
        return (
            explode_keyword_hits(texts_df, self.keywords)
            .groupBy(
                F.window("changed_at", f"{self.window_days} days", "1 day"), "keyword"
            )
            .agg(F.count_if("is_first").alias("revisions"), F.count("*").alias("hits"))
            .withColumn("window_start", utc_day("window.start"))
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.trends.merge(batch_df, version)

    def result(self) -> DataFrame:
        return self.trends.read()
