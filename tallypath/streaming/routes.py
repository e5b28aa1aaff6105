"""A streaming job that tracks the shortest candidate tour per day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallypath.functions import itineraries
from tallypath.functions.times import utc_day
from tallypath.operators.routes.cities import CityMap
from tallypath.operators.routes.scoring import TOUR_RANK_ORDER, with_tour_length
from tallypath.sources.tables import SCHEMAS
from tallypath.sources.versioned import VersionedTable
from tallypath.streaming.feeds import StreamJob


class DailyBestToursJob(StreamJob):
    """Tracks the shortest tour per UTC day in a `tours` stream. Invalid tours are written to `quarantine`."""

    def __init__(self, spark: SparkSession, path: str, cities: CityMap):
        super().__init__(path)
        self.cities = cities
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", f"{SCHEMAS['tours']}, status string"
        )
        self.daily_bests = VersionedTable(
            spark,
            f"{path}/daily_bests",
            "day date, valid_tours bigint, tour_id bigint, length_micro bigint",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn(
            "status", itineraries.validate_itinerary("itinerary", self.cities.alphabet)
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.quarantine.append(batch_df.filter("status != 'ok'"), version)
        scored_df = with_tour_length(batch_df.filter("status = 'ok'"), self.cities)
        daily_best_df = (
            scored_df.select(
                utc_day("submitted_at").alias("day"),
                F.lit(1).alias("valid_tours"),
                *TOUR_RANK_ORDER,
            )
            .unionByName(self.daily_bests.read(version - 1))
            .groupBy("day")
            .agg(
                F.sum("valid_tours").alias("valid_tours"),
                F.min(F.struct(*TOUR_RANK_ORDER)).alias("best"),
            )
        )
        self.daily_bests.replace(
            daily_best_df.select("day", "valid_tours", "best.*"), version
        )

    def result(self) -> DataFrame:
        """Return each day's shortest tour, with `is_record` set on the first day and on each new running minimum."""
        previous_min = F.min("length_micro").over(
            Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        )
        is_record = previous_min.isNull() | (F.col("length_micro") < previous_min)
        return self.daily_bests.read().withColumn("is_record", is_record)
