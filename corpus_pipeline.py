"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last return
the columns of `documents` and drop any others. Empty input produces empty output. Every stage processes full
texts regardless of length; only packing splits a text, into chunks that together cover all of it.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypath.llm.columns import document_key
from tallypath.llm.mixing import letter_ratio, with_sampling_keys
from tallypath.llm.near_duplicates import drop_near_duplicates
from tallypath.llm.packing import pack_documents
from tallypath.llm.quality_rules import (
    LabelModel,
    with_quality_metrics,
    with_quality_verdicts,
)
from tallypath.llm.queries import build_production_mix, read
from tallypath.llm.repeats import remove_repeats
from tallypath.runtime.lineage import materialize, materialize_with_cleanup, release

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicate rows are treated alike."""
    keyed_df = docs.select(*COLUMNS, document_key().alias("key"))
    metrics_df = materialize(with_quality_metrics(keyed_df).drop(*COLUMNS))
    rejected_df = with_quality_verdicts(metrics_df, LabelModel.fit(metrics_df)).filter(
        "NOT kept"
    )
    return keyed_df.join(rejected_df, "key", "left_anti").select(COLUMNS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words are retained."""
    return drop_near_duplicates(docs.select(COLUMNS))


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 100-byte spans, and drop documents that have no words left as a result.

    Null and empty texts pass through unchanged. Duplicate rows count as one document and get the same result.
    """
    trimmed_df = remove_repeats(docs.select(COLUMNS))
    is_unchanged = F.size("spans") == 0
    retained_df = trimmed_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return retained_df.withColumn(
        "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    ).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the source mix. Null is treated as a separate source."""
    keyed_df = with_sampling_keys(docs.select(COLUMNS), letter_ratio())
    return (
        build_production_mix(
            materialize(keyed_df.select("source", "size", "sampling_key"))
        )
        .repeated(keyed_df)
        .select(COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the text of every row that contains words, including duplicate rows, into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory.

    Once a stage's result is written, its intermediate files and the previous stage's result are deleted.
    """
    docs = read(spark, sf_dir, "documents")
    previous_results = []
    for _, stage in STAGES:
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        release(*previous_results)
        previous_results = [docs]
    return docs
