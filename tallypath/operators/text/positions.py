"""Positional indexing. Token positions are zero-based within each file and continue across lines."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypath.functions.tokens import tokens
from tallypath.operators.joins import Lookup
from tallypath.operators.ordering import with_preceding_aggregate
from tallypath.operators.text.index import Keywords
from tallypath.runtime.sizing import get_shuffle_partitions

FILE_KEY = ["folder", "doc"]
LINE_IDS_PER_SECTION = 4_096


def find_token_positions(lines: DataFrame, keywords: Keywords) -> DataFrame:
    """Return `(folder, doc, line_id, token, position, before, after)` for each keyword occurrence.

    `before` and `after` are the adjacent tokens in the line. They are null at line boundaries and may be
    empty strings when the adjacent token is not a keyword.
    """
    # Replace other tokens with empty placeholders to preserve positions without shuffling their text.
    masked_lines = lines.select(
        *FILE_KEY, "line_id", tokens("text").alias("words")
    ).selectExpr(
        *FILE_KEY,
        "line_id",
        "size(words) AS size",
        f"transform(words, w -> if({keywords.may_hold('w')}, w, '')) AS words",
    )
    neighbour_exprs = [
        "get(words, in_line - 1) AS before",
        "get(words, in_line + 1) AS after",
    ]
    return keywords.keep(
        with_preceding_aggregate(
            masked_lines, FILE_KEY, "line_id", "sum", "size", "offset"
        )
        .selectExpr("*", "posexplode_outer(words) AS (in_line, token)")
        .filter("token != ''")
        .selectExpr(
            *FILE_KEY,
            "line_id",
            "token",
            "coalesce(offset, 0) + in_line AS position",
            *neighbour_exprs,
        )
    )


def build_positional_sections(lines: DataFrame) -> DataFrame:
    """Build a positional index `(token, folder, doc, section_start, positions)` with bounded row sizes.

    A section is a contiguous range of a file's lines, and `section_start` is the position of its first token.
    The text is shuffled once, by section, and each section is then inverted within its partition.
    """
    section_key = [*FILE_KEY, "section"]
    sectioned_lines = lines.withColumn(
        "section", F.expr(f"line_id div {LINE_IDS_PER_SECTION}")
    )
    sizes = sectioned_lines.groupBy(*section_key).agg(
        F.sum(F.size(tokens("text"))).alias("size")
    )
    offsets = with_preceding_aggregate(
        sizes, FILE_KEY, "section", "sum", "size", "start", block_bits=[20]
    ).filter("start > 0")
    return (
        sectioned_lines.repartition(
            get_shuffle_partitions(lines.sparkSession), *section_key
        )
        .groupBy(*section_key)
        .agg(
            F.expr(
                "concat_ws(' ', sort_array(collect_list(struct(line_id, text))).text) AS text"
            )
        )
        .join(offsets, section_key, "left")
        .select(
            *FILE_KEY,
            F.expr("coalesce(start, 0) AS section_start"),
            tokens("text").alias("words"),
        )
        .mapInArrow(
            _invert_sections,
            "token string, folder string, doc string, section_start bigint, positions array<bigint>",
        )
    )


def merge_sections(sections: DataFrame) -> DataFrame:
    """Merge sections into `(token, folder, doc, positions)`, with one position list per token and file.

    Only files with multiple sections are shuffled.
    """
    multi_section_files = Lookup(
        sections.filter("section_start > 0").select(*FILE_KEY).distinct(), *FILE_KEY
    )
    sorted_positions = F.flatten(F.sort_array(F.collect_list("positions"))).alias(
        "positions"
    )
    merged = (
        multi_section_files.join(sections, "left_semi")
        .groupBy("token", *FILE_KEY)
        .agg(sorted_positions)
    )
    return merged.unionByName(
        multi_section_files.join(sections, "left_anti").drop("section_start")
    )


def _invert_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch["words"].flatten()
        row_indices = batch["words"].value_parent_indices().to_numpy()
        positions = (
            np.arange(len(words))
            + (batch["section_start"].to_numpy() - batch["words"].offsets[:-1])[
                row_indices
            ]
        )
        group_keys = (
            row_indices * len(words) + words.dictionary_encode().indices.to_numpy()
        )
        order = np.argsort(group_keys, kind="stable")
        offsets = np.flatnonzero(np.diff(group_keys[order], prepend=-1, append=-2))
        first_indices = order[offsets[:-1]]
        entries = (
            batch.drop_columns("words")
            .take(row_indices[first_indices])
            .add_column(0, "token", words.take(first_indices))
        )
        yield entries.append_column(
            "positions", pa.ListArray.from_arrays(offsets, positions[order])
        )
