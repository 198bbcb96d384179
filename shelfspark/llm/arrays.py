"""NumPy and Arrow helpers for vectorised processing of text batches.

A ragged array is stored as a flat array of values plus ``offsets``: row ``i`` holds the values from
``offsets[i]`` (inclusive) to ``offsets[i + 1]`` (exclusive).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed per slice. Intermediate arrays use up to 40 times as much memory.
SLICE_BYTES = 1024**2

# Any odd number has an inverse modulo 2**64; this one is 2**64 divided by the golden ratio.
ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def pieces(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of about ``target_bytes`` bytes of ``text``."""
    for batch in batches:
        for row_slice in slices(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Workers outlive tasks and would otherwise hold peak memory while idle."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices whose ``sizes``, excluding each slice's last element, sum to less than ``limit``."""
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // limit))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array (the inverse of :func:`byte_view`). ``offsets`` are in bytes for any ``data`` dtype."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(data.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_view(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and their row indices, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lengths)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each row. Empty rows sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = sizes_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag rows that differ from the previous row in any column. The first row is always flagged."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def rabin_karp(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute the polynomial hash modulo 2**64 of each given window of ``symbols``, in constant time per window."""

    def compute_powers(base: int) -> np.ndarray:
        return np.cumprod(np.broadcast_to(np.uint64(base), len(symbols)))

    prefixes = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * compute_powers(ODD_MULTIPLIER), out=prefixes[1:])
    return mix64(
        (prefixes[starts + lengths] - prefixes[starts])
        * compute_powers(pow(ODD_MULTIPLIER, -1, 2**64))[starts]
    )
