"""Text file I/O for itineraries and city coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypath.functions.tokens import tokens
from tallypath.operators.ordering import with_global_rank
from tallypath.sources.corpus_files import scan_lines

CITY_HEADER = ["name", "x", "y"]


def read_tours(spark: SparkSession, path: str) -> DataFrame:
    """Read one `(tour_id, itinerary)` row per token in a file or directory, numbered from 0 by file and position."""
    tokens_df = (
        scan_lines(spark, path)
        .select("*", F.posexplode(tokens("text")).alias("word_no", "itinerary"))
        .drop("text")
    )
    sort_cols = ["folder", "doc", "split_start", "sequence", "word_no"]
    return with_global_rank(tokens_df, sort_cols, "tour_id").select(
        "tour_id", "itinerary"
    )


def write_tours(tours_df: DataFrame, path: str) -> None:
    """Write one itinerary per line in `tour_id` order, which `read_tours` preserves. Fails if `path` exists."""
    tours_df.orderBy("tour_id").select("itinerary").write.text(path)


def read_cities(spark: SparkSession, path: str) -> DataFrame:
    """Read `(city, x, y)` from `name x y` lines with an optional header. Malformed lines yield null coordinates."""
    return (
        spark.read.text(path)
        .select(tokens("value").alias("fields"))
        .filter((F.size("fields") > 0) & (F.col("fields") != F.lit(CITY_HEADER)))
        .selectExpr(
            "fields[0] AS city",
            "if(size(fields) = 3, try_cast(fields[1] AS int), NULL) AS x",
            "if(size(fields) = 3, try_cast(fields[2] AS int), NULL) AS y",
        )
    )
