"""The cities and distance matrix shared by all tours in a population."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypath.functions.geometry import array_distance_micro
from tallypath.functions.itineraries import ALPHABET, city_index
from tallypath.operators.routes.matrices import build_distance_matrices


@dataclass(frozen=True, eq=False)
class CityMap:
    """City names and their pairwise distances in millionths of a unit.

    Names are single ASCII characters, which bounds the size of the matrix serialized with each task.
    """

    alphabet: str
    matrix: np.ndarray

    @classmethod
    def of(cls, cities: DataFrame, alphabet: str = ALPHABET) -> "CityMap":
        """Build a map from `(city, x, y)` rows, which must give coordinates for each `alphabet` city exactly once."""
        if not alphabet.isascii() or len(set(alphabet)) < max(len(alphabet), 2):
            raise ValueError(
                "The alphabet must be two or more different ASCII characters."
            )
        rows = cities.select("city", "x", "y").take(len(alphabet) + 1)
        coordinates = {
            city: complex(x, y)
            for city, x, y in rows
            if x is not None and y is not None
        }
        missing = [city for city in alphabet if city not in coordinates]
        if missing or len(rows) > len(alphabet):
            reason = (
                "there are too many records"
                if len(rows) > len(alphabet)
                else f"no position for {missing}"
            )
            raise ValueError(
                f"Every city of {alphabet} must be given exactly once: {reason}."
            )
        points = np.array([coordinates[city] for city in alphabet])
        return cls(alphabet, array_distance_micro(points[:, None], points))

    def encode(self, itineraries: pa.Array) -> np.ndarray:
        """Convert valid itinerary strings to rows of city indices."""
        num_cities = len(self.alphabet)
        index_by_code = np.zeros(128, np.uint8)
        index_by_code[list(self.alphabet.encode())] = range(num_cities)
        binary = itineraries.cast(pa.binary(num_cities))
        char_codes = np.frombuffer(
            binary.buffers()[1],
            np.uint8,
            len(binary) * num_cities,
            binary.offset * num_cities,
        )
        return index_by_code.take(char_codes).reshape(-1, num_cities)

    def decode(self, tours: np.ndarray) -> pa.Array:
        """Convert rows of city indices back to itinerary strings."""
        char_codes = np.frombuffer(self.alphabet.encode(), np.uint8).take(tours)
        offsets = np.arange(len(tours) + 1, dtype=np.int32) * len(self.alphabet)
        return pa.StringArray.from_buffers(
            len(tours), pa.py_buffer(offsets), pa.py_buffer(char_codes.tobytes())
        )


def build_distance_matrix(cities: DataFrame, alphabet: str = ALPHABET) -> DataFrame:
    """Return `(src, dst, dist_micro)` for all ordered pairs of city indices."""
    stops = cities.withColumns(
        {"route_id": F.lit(0), "stop_no": city_index(F.col("city"), alphabet)}
    )
    return build_distance_matrices(stops).drop("route_id")
