"""Column expressions shared by several operators. All use only built-in Spark functions."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypath.functions.tokens import tokens

MAX_ID = 2**63 - 1


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def word_count(text: Column | str) -> Column:
    return F.size(tokens(text)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Return a struct key that identifies a document and sorts by id, even when ids are null or duplicated."""
    doc_id = F.col("doc_id").cast("bigint")
    doc_hash = F.xxhash64(doc_id, text_or_empty())
    return F.struct(
        F.coalesce(doc_id, F.lit(MAX_ID)).alias("ordinal"),
        doc_hash.alias("variant"),
        doc_id.alias("id"),
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `body`.

    Spark re-evaluates an expression inside a lambda for every element, and the optimizer may inline a
    projected column there. Binding the value as a lambda argument avoids both.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nest_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all columns in the struct `row` so that their names cannot collide with the added `temp_columns`."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items())
    )


def unnest_columns(nested_df: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by `nest_columns` and add `results`, replacing any columns of the same name."""
    row = F.col("row")
    columns = [
        row.getField(name).alias(name)
        for name in nested_df.schema["row"].dataType.names
    ]
    names = [name.lower() for name in nested_df.schema["row"].dataType.names]
    restored = [
        results[name].alias(name) if name in results else column
        for name, column in zip(names, columns)
    ]
    return nested_df.select(
        *restored,
        *(value.alias(name) for name, value in results.items() if name not in names)
    )
