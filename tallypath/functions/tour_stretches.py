"""Run-length and dictionary encoding of consecutive tours as the Arrow columns `(itinerary, picks, copies)`.

Each row is a block of `copies` tours. If they are all identical, `picks` is empty. Otherwise `itinerary` concatenates
the distinct tours, and `picks` holds each tour's zero-based index into them. `picks` is never null,
because Spark takes quadratic time to pass a batch of null arrays to Python.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Below this many runs of identical tours, one row per run is cheaper than a single dictionary-encoded row.
MIN_MIXED_RUNS = 16
# Approximate number of tours to encode or decode at a time.
TOURS_PER_BATCH = 200_000


def encode_tour_runs(
    itineraries: pa.Array, codes: np.ndarray, is_start: np.ndarray, max_block_size: int
) -> tuple[np.ndarray, list]:
    """Encode the tours `itineraries[codes]` as blocks; return the block start offsets and the encoded columns.

    A block starts wherever `is_start` is true and has at most `max_block_size` tours, which must fit in a smallint.
    """
    is_start = is_start.copy()
    is_start[::max_block_size] = True
    block_ids = is_start.cumsum() - 1
    is_run_start = is_start | (np.diff(codes, prepend=-1) != 0)
    is_start |= (
        is_run_start
        & (np.bincount(block_ids[is_run_start]) < MIN_MIXED_RUNS)[block_ids]
    )
    starts = np.flatnonzero(is_start)
    block_ids = is_start.cumsum() - 1
    # Dictionary indices are assigned in order of first appearance, so each block gets a contiguous range.
    encoded = pa.array(block_ids * len(itineraries) + codes).dictionary_encode()
    dict_indices = encoded.indices.to_numpy()
    dict_values = itineraries.take(encoded.dictionary.to_numpy() % len(itineraries))
    offsets = np.append(dict_indices[starts], len(dict_values))
    copies = np.diff(starts, append=len(codes))
    is_mixed = np.diff(offsets) > 1
    picks = (dict_indices - offsets[block_ids])[is_mixed[block_ids]].astype(np.int16)
    return starts, [
        pc.binary_join(
            pa.ListArray.from_arrays(offsets, dict_values.cast(pa.string())), ""
        ),
        pa.ListArray.from_arrays(np.append(0, (copies * is_mixed).cumsum()), picks),
        pa.array(copies),
    ]


def flatten_itineraries(itinerary: pa.Array, num_cities: int) -> pa.Array:
    """Split the blocks' concatenated itineraries into individual itineraries of `num_cities` cities each."""
    concatenated = itinerary.cast(pa.string())
    _, offsets_buffer, data_buffer = concatenated.buffers()
    start, end = np.frombuffer(
        offsets_buffer, np.int32, len(concatenated) + 1, 4 * concatenated.offset
    )[[0, -1]]
    offsets = np.arange(start, end + 1, num_cities, dtype=np.int32)
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), data_buffer
    )


def decode_tour_runs(
    itinerary: pa.Array, picks: pa.Array, copies: np.ndarray, num_cities: int
) -> np.ndarray:
    """Decode the blocks into one index per tour, pointing into the result of `flatten_itineraries`."""
    distinct_counts = pc.binary_length(itinerary).to_numpy() // num_cities
    codes = np.repeat(distinct_counts.cumsum() - distinct_counts, copies)
    codes[np.repeat(distinct_counts > 1, copies)] += picks.flatten().to_numpy()
    return codes


def split_batches(
    batches: Iterable[pa.RecordBatch], size_col: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices small enough to decode, using the per-row tour counts in `size_col`."""
    for batch in batches:
        starts = np.flatnonzero(
            np.diff(batch[size_col].to_numpy().cumsum() // TOURS_PER_BATCH, prepend=-1)
        )
        yield from map(
            batch.slice, starts.tolist(), np.diff(starts, append=len(batch)).tolist()
        )


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine batches with one tour per row into batches large enough to encode efficiently."""
    pending, num_rows = [], 0
    for batch in batches:
        pending.append(batch)
        num_rows += len(batch)
        if num_rows >= TOURS_PER_BATCH:
            yield pa.concat_batches(pending)
            pending, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(pending)
