"""MinHash LSH band keys, used as secondary keys for sets that share large posting lists, such as templated pages.

A band key hashes the minimum values of a set under several permutations of its hashes. Sets with Jaccard similarity
`s` collide on a band of `rows` values with probability `s ** rows`: see Broder, "On the resemblance and containment of
documents" (1997). More rows per band reduce false positives, and more bands reduce false negatives.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Probability that two sets exactly at the similarity threshold share no band key, regardless of group size.
FALSE_NEGATIVE_RATE = 1e-8
# For groups larger than `SMALL_CROWD`, the number of bands grows as the group size to the power `KEY_GROWTH`.
SMALL_CROWD, KEY_GROWTH = 128, 0.45
MAX_ROWS_PER_BAND = 32
VALUES_PER_CHUNK = 64


class Bands(NamedTuple):
    """LSH banding parameters: each set gets `keys` band keys of `rows` MinHash values each."""

    rows: int
    keys: int

    @classmethod
    def for_crowd(cls, group_size: int, threshold_pct: int) -> "Bands":
        similarity = min(threshold_pct, 99) / 100
        target_rows = KEY_GROWTH * math.log(
            max(1, group_size / SMALL_CROWD), 1 / similarity
        )
        rows = min(max(1, math.ceil(target_rows)), MAX_ROWS_PER_BAND)
        return cls(
            rows,
            math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log1p(-(similarity**rows))),
        )

    def keys_of(self, hash_sets: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the band keys for each set of 64-bit hashes. Sets must be non-empty."""
        rng = np.random.default_rng(0)
        multipliers = (
            rng.integers(2**32, size=self.keys * self.rows, dtype=np.uint32) | 1
        )
        weights = rng.integers(2**63, size=(self.keys, self.rows)) | 1
        for hashes in hash_sets:
            values = (hashes >> 32).astype(np.uint32)[:, None]
            chunks = np.split(
                values, range(VALUES_PER_CHUNK, len(values), VALUES_PER_CHUNK)
            )
            signature = np.full(len(multipliers), 2**32 - 1, np.uint32)
            for chunk in chunks:
                np.minimum(signature, (chunk * multipliers).min(axis=0), out=signature)
            yield (signature.reshape(weights.shape) * weights).sum(axis=1)
