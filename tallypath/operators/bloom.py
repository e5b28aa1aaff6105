"""A Bloom filter made of built-in expressions, to thin rows out where they lie before an exact join."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With these, about one other value in two hundred passes.
BITS_PER_KEY, BITS_SET = 16, 4
MAX_BYTES = 32 * 1024**2


class BloomFilter:
    """The values of a one-column table with `size` rows. Each sets a few bits of one 64-bit word.

    Tasks fill the words and only these reach the driver, `max_bytes` at most. With more keys than that has room
    for, more other values pass; no key is ever refused.
    """

    def __init__(self, keys: DataFrame, size: int, max_bytes: int = MAX_BYTES):
        self._words = max(1, min(math.ceil(size * BITS_PER_KEY / 64), max_bytes // 8))
        word, mask = self._place(keys[0])
        numbers, bits = keys.groupBy(word).agg(F.bit_or(mask)).toArrow().columns
        words = np.zeros(self._words, np.int64)
        words[numbers.to_numpy()] = bits.to_numpy()
        # As a subquery the words travel once with each stage, and stay out of the text of its plan.
        row = pa.table({"words": pa.ListArray.from_arrays([0, len(words)], words)})
        self._filled = keys.sparkSession.createDataFrame(row)

    def may_hold(self, value: Column) -> Column:
        """True for every key, given as the same type, and for few other values."""
        word, mask = self._place(value)
        return F.bitwise_not(self._filled.scalar()[word]).bitwiseAND(mask) == 0

    def _place(self, value: Column) -> tuple[Column, Column]:
        digest, mask = F.xxhash64(value), F.expr("0L")
        for number in range(BITS_SET):
            bit = F.shiftright(digest, 6 * number).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(F.call_function("shiftleft", F.expr("1L"), bit))
        return (F.shiftrightunsigned(digest, 6 * BITS_SET) % self._words).cast(
            "int"
        ), mask
