"""Predefined queries taking `(spark, data_dir)`. Each runs an operator on its full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypath.llm.columns import document_key
from tallypath.llm.context_tree import ContextTree
from tallypath.llm.filter_audit import FILTERS, audit_filters, flag_filter_failures
from tallypath.llm.language import LanguageModel
from tallypath.llm.mixing import (
    SourceMix,
    assign_cyclic_weights,
    letter_ratio,
    with_sampling_keys,
)
from tallypath.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tallypath.llm.neighbours import CodeIndex
from tallypath.llm.packing import pack_documents
from tallypath.llm.quality_classifier import QualityModel, extract_text_features
from tallypath.llm.quality_rules import (
    LabelModel,
    with_quality_metrics,
    with_quality_verdicts,
)
from tallypath.llm.repeats import remove_repeats
from tallypath.llm.unigrams import UnigramModel
from tallypath.llm.url_filter import extract_declared_links, filter_urls
from tallypath.llm.warc import WarcArchive
from tallypath.llm.whitening import Whitening
from tallypath.runtime.lineage import materialize, new_scratch_path
from tallypath.sources.tables import create_local_table, read_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
}

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(
        spark, data_dir, name, spread=name == "documents", schemas=SCHEMAS
    )


def build_production_mix(keyed_df: DataFrame) -> SourceMix:
    """Build a mix with source weights cycling 3, 1, 2, a budget of 1.5 times the word count, and at most two epochs."""
    return SourceMix(
        keyed_df, assign_cyclic_weights(keyed_df, SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth vector, excluding the vector itself."""
    embeddings = read(spark, data_dir, "embeddings")
    return CodeIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 100-byte substrings and return each document's removal counts and a digest of what remains."""
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(
        read(spark, data_dir, "documents").select("doc_id", "text"), length=100
    ).select(
        "doc_id",
        (F.length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with its position in a packed training sequence."""
    return pack_documents(read(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the positive labels in a two-thirds training split."""
    held_out = _assign_fold(3) == 1
    features_df = materialize(extract_text_features(read(spark, data_dir, "documents")))
    train_df = features_df.filter(~held_out)
    positive_labels = read(spark, data_dir, "labels").filter("quality = 1")
    model = QualityModel.fit(
        materialize(train_df.join(positive_labels, "doc_id", "left_semi")), train_df
    )
    scored_df = features_df.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored_df.withColumn("predicted", F.expr("int(score >= 0.5)"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the mix samples from each document."""
    keyed_df = with_sampling_keys(read(spark, data_dir, "documents"), letter_ratio())
    keyed_df = materialize(keyed_df.select("doc_id", "source", "size", "sampling_key"))
    sampled_df = build_production_mix(keyed_df).with_copies(keyed_df)
    return sampled_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.8 on four-word shingles."""
    return near_duplicate_groups(
        read(spark, data_dir, "documents"), SimilarityConfig(words=4, percent=80)
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    predictions_df = LanguageModel.fit(docs.filter(~held_out)).predict(docs)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics and whether it passes the quality rules."""
    metrics_df = materialize(
        with_quality_metrics(
            read(spark, data_dir, "documents").select("doc_id", "text")
        ).drop("text")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return with_quality_verdicts(metrics_df, LabelModel.fit(metrics_df)).select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, based on its own URL and falling back to its alias URLs."""
    pages = read(spark, data_dir, "pages")
    rules = create_local_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return filter_urls(
        pages.select("page_id", "url"), rules, extract_declared_links(pages)
    ).drop("url")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return the record metadata."""
    archive = WarcArchive(spark, new_scratch_path(spark, "archive"))
    archive.write(read(spark, data_dir, "pages"))
    return archive.read().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under context-tree weighting and unigram models, trained on a 6/7 split."""
    docs = read(spark, data_dir, "documents").withColumn("key", document_key())
    held_out = _assign_fold(7) == 2
    unigram_df = (
        UnigramModel.fit(docs.filter(~held_out))
        .score(docs, "key")
        .withColumnRenamed("score", "base_score")
    )
    context_tree_df = (
        ContextTree.fit(docs.filter(~held_out))
        .score(docs, "key")
        .drop("doc_id")
        .distinct()
    )
    metric_cols = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    ]
    return unigram_df.join(context_tree_df, "key").select(
        "doc_id", held_out.alias("held_out"), *metric_cols
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's whitened coordinates on the top four principal components, one row per component."""
    embeddings = read(spark, data_dir, "embeddings")
    model = Whitening.fit(embeddings, components=4)
    coordinates = model.transform(embeddings).select("*", F.posexplode("whitened"))
    return coordinates.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.centre.n).cast("bigint").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(model.explained)[F.col("pos")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-source removal counts at each step of every permutation of the five filters."""
    docs = read(spark, data_dir, "documents").withColumn(
        "part", F.coalesce("source", F.lit(""))
    )
    label_aggs = [F.expr("max(quality = 1) AS good"), F.expr("max(toxic = 1) AS toxic")]
    labels = read(spark, data_dir, "labels").groupBy("doc_id").agg(*label_aggs)
    return audit_filters(
        flag_filter_failures(docs, "part").join(labels, "doc_id", "left"),
        FILTERS,
        ["good", "toxic"],
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold by hashing its id. Null ids go to fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n_folds, F.lit(0))
