"""Score tours on maps of any size by joining against a distance table.

Tours are `(*keys, tour_id, tour)` rows, where `tour` is an array of city indices. The `keys` identify the map when
there are several, and together with `tour_id` they identify a tour. The full distance matrix is never loaded on the
driver or in a single task.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallypath.functions.geometry import distance_micro
from tallypath.operators.joins import Lookup
from tallypath.runtime import files
from tallypath.runtime.buckets import read_bucketed_table, write_bucketed_table
from tallypath.runtime.lineage import cut
from tallypath.runtime.sizing import get_shuffle_partitions


@dataclass(frozen=True)
class DistanceTable:
    """A distance matrix stored as `cells (*keys, src, dst, dist_micro)`.

    The matrix may be sparse or asymmetric. Duplicate cells resolve to the minimum distance.
    """

    cells: DataFrame
    keys: Sequence[str] = ()

    @classmethod
    def along(
        cls, tours: DataFrame, coordinates: DataFrame, keys: Sequence[str] = ()
    ) -> "DistanceTable":
        """Compute Euclidean distances from `coordinates (*keys, city, x, y)` for only the legs used by `tours`.

        Use this for maps whose full matrix would be too large to store.
        """
        positions = Lookup(
            coordinates.select(*keys, "city", F.struct("x", "y").alias("position")),
            *keys,
            "city",
        )
        cells = cut(_explode_legs(tours, keys).select(*keys, "src", "dst").distinct())
        for city_col, position_col in (("src", "a"), ("dst", "b")):
            cells = positions.renamed(*keys, city_col, position_col).join(cells)
        return cls(
            cells.select(
                *keys, "src", "dst", distance_micro("a", "b").alias("dist_micro")
            ),
            keys,
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "DistanceTable":
        layout = json.loads(files.read_text_file(spark, f"{path}/layout.json"))
        key_cols = [*layout["keys"], "src", "dst"]
        return cls(
            read_bucketed_table(
                spark, f"{path}/cells", layout["schema"], key_cols, layout["buckets"]
            ),
            layout["keys"],
        )

    def write(self, path: str, buckets: int | None = None) -> "DistanceTable":
        """Write the cells to the new directory `path`, bucketed by join key so that scoring does not shuffle them."""
        spark = self.cells.sparkSession
        key_cols = [*self.keys, "src", "dst"]
        files.raise_if_exists(spark, path)
        buckets = buckets or get_shuffle_partitions(spark)
        write_bucketed_table(
            self.cells.repartition(buckets, *key_cols),
            f"{path}/cells",
            key_cols,
            buckets,
        )
        layout = {
            "keys": list(self.keys),
            "schema": self.cells.schema.toNullable().toDDL(),
            "buckets": buckets,
        }
        files.write_text_file(spark, f"{path}/layout.json", json.dumps(layout))
        return self.read(spark, path)

    def used_by(self, tours: DataFrame) -> DataFrame:
        """Return the cells for the legs in `tours`. Legs are deduplicated before the join."""
        key_cols = [*self.keys, "src", "dst"]
        dtypes = dict(self.cells.dtypes)
        legs = (
            _explode_legs(tours, self.keys)
            .select(*(F.col(name).cast(dtypes[name]) for name in key_cols))
            .distinct()
        )
        return (
            self.cells.join(legs, key_cols, "left_semi")
            .groupBy(*key_cols)
            .agg(F.min("dist_micro").alias("dist_micro"))
        )

    def legs(self, tours: DataFrame) -> DataFrame:
        """Return `(*keys, tour_id, leg, src, dst, dist_micro, total_micro)`. A missing distance raises an error."""
        window = (
            Window.partitionBy(*self.keys, "tour_id")
            .orderBy("leg")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return self._measured(tours).withColumn(
            "total_micro", F.sum("dist_micro").over(window)
        )

    def lengths(self, tours: DataFrame, output_col: str = "length_micro") -> DataFrame:
        """Add each tour's total length, which is 0 for a tour that is null or has fewer than two cities."""
        tour_keys = [*self.keys, "tour_id"]
        totals = (
            self._measured(tours)
            .groupBy(*tour_keys)
            .agg(F.sum("dist_micro").alias("_length"))
        )
        joined = tours.join(totals, tour_keys, "left").select(*tours.columns, "_length")
        return joined.withColumn(output_col, F.coalesce("_length", F.lit(0))).drop(
            "_length"
        )

    def closed_legs(self, tours: DataFrame) -> DataFrame:
        """Return `(*keys, tour_id, tour, legs)`, with each leg's distance, including last city back to first."""
        return _collect_leg_arrays(
            self._measured(
                tours.withColumn("tour", F.expr("tour || slice(tour, 1, 1)"))
            ),
            self.keys,
        )

    def _measured(self, tours: DataFrame) -> DataFrame:
        joined = Lookup(self.used_by(tours), *self.keys, "src", "dst").join(
            _explode_legs(tours, self.keys), "left"
        )
        missing_error = F.raise_error(
            F.format_string(
                "There is no distance from city %s to city %s.", "src", "dst"
            )
        )
        distance = F.coalesce("dist_micro", missing_error).alias("dist_micro")
        return joined.select(*self.keys, "tour_id", "leg", "src", "dst", distance)


class CoordinateTable:
    """A map that computes Euclidean distances from `coordinates (*keys, city, x, y)` instead of storing them."""

    def __init__(self, coordinates: DataFrame, keys: Sequence[str] = ()):
        by_city = coordinates.filter("x IS NOT NULL AND y IS NOT NULL").groupBy(
            *keys, "city"
        )
        self.keys = keys
        self._positions = Lookup(
            by_city.agg(F.min(F.struct("x", "y")).alias("here")), *keys, "city"
        )

    def located(self, maps: DataFrame) -> DataFrame:
        """Add `places (city, x, y)`, keeping only rows whose sorted `cities` are distinct and all have coordinates."""
        exploded = maps.selectExpr(
            *maps.drop("cities").columns,
            "size(cities) AS size",
            "explode(cities) AS city",
        )
        places_agg = F.expr(
            "sort_array(collect_set(struct(city, double(here.x) AS x, double(here.y) AS y))) AS places"
        )
        aggregated = (
            self._positions.join(exploded)
            .groupBy(*exploded.drop("city").columns)
            .agg(places_agg)
        )
        return aggregated.filter("size(places) = size").drop("size")

    def closed_legs(self, tours: DataFrame) -> DataFrame:
        """Return leg distances in the same format as `DistanceTable.closed_legs`.

        A city without coordinates raises an error. Duplicate cities resolve to the minimum `(x, y)`.
        """
        stops = tours.selectExpr(
            *self.keys, "tour_id", "posexplode(tour) AS (leg, city)"
        )
        missing_error = F.raise_error(
            F.format_string("City %s has no position.", "city")
        )
        joined = self._positions.join(stops, "left").withColumn(
            "here", F.coalesce("here", missing_error)
        )
        window = Window.partitionBy(*self.keys, "tour_id").orderBy("leg")
        legs = joined.withColumn(
            "there",
            F.coalesce(F.lead("here").over(window), F.first("here").over(window)),
        )
        with_distances = legs.withColumns(
            {"src": F.col("city"), "dist_micro": distance_micro("here", "there")}
        )
        return _collect_leg_arrays(with_distances, self.keys)


def filter_complete_tours(tours: DataFrame, num_cities: int) -> DataFrame:
    """Keep the tours that visit each city from 0 to `num_cities` - 1 exactly once."""
    return tours.filter(
        f"size(tour) = {num_cities} AND sort_array(tour) = transform(tour, (city, at) -> at)"
    )


def _collect_leg_arrays(legs: DataFrame, keys: Sequence[str]) -> DataFrame:
    sorted_legs = F.expr(
        "sort_array(collect_list(struct(leg, src, bigint(dist_micro) AS dist_micro))) AS legs"
    )
    aggregated = legs.groupBy(*keys, "tour_id").agg(sorted_legs)
    return aggregated.selectExpr(
        *keys, "tour_id", "legs.src AS tour", "legs.dist_micro AS legs"
    )


def _explode_legs(tours: DataFrame, keys: Sequence[str]) -> DataFrame:
    legs_sql = "transform(slice(tour, 2, size(tour)), (city, at) -> struct(at AS leg, tour[at] AS src, city AS dst))"
    return tours.selectExpr(*keys, "tour_id", f"inline({legs_sql})")
