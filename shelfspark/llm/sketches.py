"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfspark.llm.arrays import (
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
)
from shelfspark.llm.words import Words

_VALUE_BITS = 40
_EMPTY_BIN = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, and the per-text offsets."""
    words = Words.split(texts, lower=True)
    windows = words.windows(shingle_words, keep_short=True)
    hashes = words.hashes(windows)
    for start, end in pairwise(windows.offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = run_start_mask(
        hashes, offsets_to_row_indices(windows.offsets)
    )
    return (
        hashes[is_first_occurrence],
        sizes_to_offsets(is_first_occurrence)[windows.offsets],
    )


def similarity_sketches(
    elements: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute a similarity sketch of ``n_bins`` values for each set.

    Two sketches match in any given bin with probability equal to the Jaccard similarity of their sets.
    The number of matching bins satisfies Chernoff bounds, as it does for independent MinHashes.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from the
    first round that hits it. A set is finished once all its bins are filled, which takes one round for a
    large set. Round ``n_bins + j`` assigns every element to bin ``j``, so any non-empty set fills every bin.
    """
    set_sizes = np.diff(offsets)
    sketches = np.full((len(set_sizes), n_bins), _EMPTY_BIN)
    pending_sets = np.flatnonzero(set_sizes)
    for round_index, salt in enumerate(
        mix64(np.arange(1, 2 * n_bins + 1, dtype=np.uint64))
    ):
        if not len(pending_sets):
            break
        hashes = mix64(
            elements[concat_ranges(offsets[pending_sets], set_sizes[pending_sets])]
            ^ salt
        )
        bins = (
            ((hashes >> _VALUE_BITS) * n_bins >> 64 - _VALUE_BITS).view(np.int64)
            if round_index < n_bins
            else round_index - n_bins
        )
        values = hashes & (1 << _VALUE_BITS) - 1 | round_index << _VALUE_BITS
        np.minimum.at(
            sketches.reshape(-1),
            np.repeat(pending_sets * n_bins, set_sizes[pending_sets]) + bins,
            values,
        )
        pending_sets = pending_sets[sketches[pending_sets].max(axis=1) == _EMPTY_BIN]
    return sketches
