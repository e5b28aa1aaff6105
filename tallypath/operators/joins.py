"""Skew-resistant joins, for data in which one key holds a large share of the rows."""

from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from tallypath.runtime.lineage import checkpoint_and_count, checkpoint_with_metrics
from tallypath.runtime.sizing import get_broadcast_threshold, get_shuffle_partitions

FIELD_BYTES = 8
LANES_PER_PARTITION = 4


class Lookup:
    """A lookup table with few rows per key, checkpointed and sized once, for joining to skewed fact tables.

    It is broadcast if its measured size is within `spark.sql.autoBroadcastJoinThreshold`, and joined
    with `salted_join` otherwise. The same pass evaluates the SQL aggregates in `metrics` into `measured`.
    """

    def __init__(self, df: DataFrame, /, *keys: str, **metrics: str):
        self.keys = list(keys)
        self.rows, self.measured = checkpoint_with_metrics(
            df, bytes=f"coalesce(sum({_row_size_sql(df)}), 0)", **metrics
        )
        self.is_empty = self.measured["bytes"] == 0
        self.is_small = self.measured["bytes"] <= get_broadcast_threshold(
            df.sparkSession
        )

    def renamed(self, *names: str) -> "Lookup":
        """Return a lookup over the same checkpoint with renamed columns, for joining on different key columns."""
        aliased = copy(self)
        aliased.rows, aliased.keys = self.rows.toDF(*names), [
            names[self.rows.columns.index(key)] for key in self.keys
        ]
        return aliased

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join with `facts` on the left. `how` is one of `inner`, `left`, `left_semi` or `left_anti`."""
        if self.is_small:
            return facts.join(F.broadcast(self.rows), self.keys, how)
        return salted_join(facts, self.rows, self.keys, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` to `lookup` with a shuffle, spreading each hot key's rows over several salt values.

    Each salt value covers at most a quarter of an average partition of `facts`, and a key is hot if it needs
    more than one. There are fewer than four hot keys per partition, so they can be broadcast regardless of
    the data size. Only their lookup rows are replicated, once per salt value.
    """
    key_counts = facts.groupBy(*keys).agg(F.count("*").alias("_rows"))
    rows_per_salt = key_counts.agg(
        F.sum("_rows")
        / (LANES_PER_PARTITION * get_shuffle_partitions(facts.sparkSession))
    ).scalar()
    required_salts = F.ceil(F.col("_rows") / rows_per_salt).alias("_lanes")
    hot_keys, num_hot_keys = checkpoint_and_count(
        key_counts.select(*keys, required_salts).filter("_lanes > 1")
    )
    if not num_hot_keys:
        return facts.join(lookup.hint("merge"), keys, how)
    num_salts = F.coalesce("_lanes", F.lit(1))
    # Unlike a random salt, this is stable across task retries. The partition ID spreads duplicate rows.
    hashable_cols = [name for name, dtype in facts.dtypes if "map<" not in dtype]
    salt = F.hash(*hashable_cols).cast("bigint") + F.spark_partition_id()
    salted = facts.join(F.broadcast(hot_keys), keys, "left").withColumn(
        "_lane", F.pmod(salt, num_salts)
    )
    replicated = lookup.join(F.broadcast(hot_keys), keys, "left").withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_lanes")
        .join(replicated.drop("_lanes").hint("merge"), [*keys, "_lane"], how)
        .drop("_lane")
    )


def _row_size_sql(df: DataFrame) -> str:
    size_exprs = [
        f"coalesce(octet_length(cast(`{field.name}` AS string)), 0)"
        for field in df.schema
        if not isinstance(field.dataType, NumericType | BooleanType)
    ]
    return " + ".join([f"{FIELD_BYTES * (1 + len(df.columns))}L", *size_exprs])
