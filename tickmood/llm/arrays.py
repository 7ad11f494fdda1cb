"""Arrow and NumPy utilities for processing record batches on the executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd 64-bit multipliers with well-distributed bits.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by ``len(keys)``."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of the array, each exceeding ``target_bytes`` by at most one text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    for start, stop in pairwise(run_offsets(starts // target_bytes)):
        yield texts[start:stop]


def coalesce_arrays(
    arrays: Iterable[np.ndarray], min_bytes: int
) -> Iterator[np.ndarray]:
    """Concatenate arrays into chunks of at least ``min_bytes``. The last chunk may be smaller."""
    pending, pending_bytes = [], 0
    for array in arrays:
        pending.append(array)
        pending_bytes += array.nbytes
        if pending_bytes >= min_bytes:
            yield np.concatenate(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield np.concatenate(pending)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by an integer key so that no key spans two batches."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        keys = rows[key].to_numpy()
        last_key_start = np.searchsorted(keys, keys[-1])
        if last_key_start:
            yield rows[:last_key_start]
        remainder = rows[last_key_start:]
    if remainder is not None:
        yield remainder


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data and byte offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def unflatten_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    return unflatten_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets that delimit them."""
    utf32 = str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit hashes in place so that the high bits depend on every input bit."""
    hashes ^= hashes >> np.uint64(32)
    hashes *= _MIX_MULTIPLIER
    return hashes


class SubstringHashes:
    """Computes a 64-bit polynomial hash of any substring in constant time using prefix sums."""

    def __init__(self, characters: np.ndarray):
        count = len(characters) + 1
        self._unshift = np.cumprod(
            np.full(count, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        weighted = np.cumprod(np.full(count, _HASH_BASE, np.uint64))
        weighted[1:] *= characters + np.uint32(1)
        self._sums = np.cumsum(weighted, out=weighted)

    def between(
        self, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each substring ``[start, stop)``."""
        hashes = self._sums[stops] - self._sums[starts]
        hashes *= self._unshift[starts]
        return mix_hashes(hashes)
