"""NumPy suffix array routines that `repeats` runs on each shard. Bytes past the end of a shard are read as zero."""

from typing import NamedTuple

import numpy as np

WORD_BYTES = 8
# The first sort compares this many bytes, which leaves room for a position in the same 64 bits.
INITIAL_SORT_DEPTH = 5
# From this depth on, few tied suffixes are reordered, so an adaptive sort is faster.
NEARLY_SORTED_DEPTH = 20
# Kasai's algorithm is sequential, so the text is split into chunks of this length and vectorized across them.
STRETCH = 32


class SortedRun(NamedTuple):
    """Distinct fixed-length byte strings in suffix order, each with the location of its first occurrence."""

    windows: np.ndarray
    places: np.ndarray


def read_uint64_words(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read a little-endian uint64 at every byte position of `data`, plus `padding` positions past its end."""
    padded = np.concatenate([data, np.zeros(padding + WORD_BYTES, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,)).copy()


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions of `data`, sorted by at least the first `depth` bytes of their suffixes.

    Uses prefix doubling; see Larsson and Sadakane, "Faster suffix sorting" (2007). Each pass sorts only the
    groups that are still tied, by the rank of the suffix that starts where the sorted prefix ends.
    """
    size = len(data)
    position_bits = len(data).bit_length()
    suffix_array = np.arange(size)
    rank = np.zeros(size + depth, np.int32)
    slots, suffixes = np.arange(size), np.arange(size)
    keys = (
        read_uint64_words(data).byteswap() >> 8 * (WORD_BYTES - INITIAL_SORT_DEPTH)
    ).view(np.int64)
    sorted_depth = INITIAL_SORT_DEPTH
    while len(suffixes):
        keys, suffixes = _sort_by_key(
            keys,
            suffixes,
            position_bits,
            nearly_sorted=sorted_depth >= NEARLY_SORTED_DEPTH,
        )
        suffix_array[slots] = suffixes
        if sorted_depth >= depth:
            break
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_ranks = np.maximum.accumulate(slots * is_boundary[:-1]) + 1
        rank[suffixes] = group_ranks
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = group_ranks[tied] << position_bits | rank[sorted_depth:][suffixes]
        sorted_depth *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor, up to `depth`; 0 for the first.

    See Kasai et al., "Linear-time longest-common-prefix computation" (2001): in text order, the LCP decreases
    by at most one byte from one suffix to the next, so the comparison resumes there.
    """
    size = len(data)
    words = read_uint64_words(data, depth)
    rank = np.full(size + 1, size, np.int32)
    predecessors = np.zeros(size, np.int64)
    rank[suffix_array], predecessors[suffix_array[1:]] = (
        np.arange(size),
        suffix_array[:-1],
    )
    lcp = np.zeros(size, np.int32)
    lower_bounds = np.zeros(-(-size // STRETCH), np.int64)
    for step in range(min(STRETCH, size)):
        current = np.arange(step, size, STRETCH)
        previous = predecessors[step::STRETCH].copy()
        lengths = lower_bounds[: len(current)]
        active = np.flatnonzero(current != suffix_array[0])
        while len(active):
            matched = lengths[active]
            diff_bits = (
                words[current[active] + matched] ^ words[previous[active] + matched]
            )
            matched += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            lengths[active] = np.minimum(matched, depth)
            active = active[(diff_bits == 0) & (matched < depth)]
        lcp[step::STRETCH] = lengths
        # Suffixes tied at the full depth may be in reverse order one byte later, which resets the lower bound.
        lower_bounds = np.maximum(lengths - 1, 0) * (
            rank[previous + 1] < rank[current + 1]
        )
    return lcp[suffix_array]


def merge_runs(left: SortedRun, right: SortedRun) -> tuple[SortedRun, np.ndarray]:
    """Merge two runs by binary search. Also return the later location of each window present in both."""
    shorter, longer = sorted((left, right), key=lambda run: len(run.windows))
    insert_indices = np.searchsorted(longer.windows, shorter.windows)
    is_new = longer.windows.take(insert_indices, mode="clip") != shorter.windows
    match_indices = insert_indices[~is_new]
    existing = longer.places[match_indices]
    incoming = shorter.places[~is_new]
    differs = existing != incoming
    is_earlier = np.take_along_axis(
        incoming < existing, differs.argmax(axis=1, keepdims=True), axis=1
    )
    locations = longer.places.copy()
    locations[match_indices] = np.where(is_earlier, incoming, existing)
    merged = SortedRun(
        np.insert(longer.windows, insert_indices[is_new], shorter.windows[is_new]),
        np.insert(locations, insert_indices[is_new], shorter.places[is_new], axis=0),
    )
    return merged, np.where(is_earlier, existing, incoming)[differs.any(axis=1)]


def _sort_by_key(
    keys: np.ndarray, positions: np.ndarray, position_bits: int, nearly_sorted: bool
) -> tuple[np.ndarray, ...]:
    """Sort both arrays by `keys`. This is several times faster when a key and a position pack into one integer."""
    if int(keys.max()).bit_length() + position_bits < 64:
        packed = keys << position_bits | positions
        packed.sort(stable=nearly_sorted)
        return packed >> position_bits, packed & (1 << position_bits) - 1
    order = np.argsort(keys)
    return keys[order], positions[order]
