"""Deduplicate passages across documents using Rabin-Karp hashes of sliding word windows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfspark.llm.arrays import byte_view, list_view, offsets_to_row_indices, pieces
from shelfspark.llm.corpus import DOC_KEY, select_keyed_texts
from shelfspark.llm.intervals import SPANS_SCHEMA, Intervals
from shelfspark.llm.repeats import find_duplicate_positions
from shelfspark.llm.words import Words

WINDOW_WORDS = 13

_BYTES_PER_WORD = 6


def remove_duplicate_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, passes: int = 2
) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also occurs in an earlier document.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on
    the original input, and windows repeated only within one document are not removed. Two windows are
    treated as equal when both a 64-bit hash and an independently hashed bucket match. The bucket count
    scales with the corpus, so the false positive probability per window stays near 1e-13 at any size.

    Texts that are null, empty or shorter than the window are unchanged, and identical rows count as one
    document. Null ids sort last, texts with the same id are ordered by hash, and other columns are ignored.
    Long texts are not truncated, and empty input returns an empty result.

    Args:
        passes: number of scans used to count hashes; more passes need less shuffle space.

    Returns:
        One row per input row, with ``doc_id``, ``n_words``, ``n_removed``, the maximal ``removed`` intervals of
        word indices (zero-based, end exclusive) and the remaining ``text``, whose layout is otherwise unchanged.
    """
    keyed_docs = select_keyed_texts(docs)
    duplicate_positions = find_duplicate_positions(
        keyed_docs,
        partial(_hash_windows, window),
        bytes_per_occurrence=_BYTES_PER_WORD,
        with_earliest=False,
        passes=passes,
    )
    annotated_docs = keyed_docs.join(duplicate_positions, DOC_KEY, "left").drop(
        *DOC_KEY
    )
    schema = f"doc_id long, n_words long, n_removed long, removed {SPANS_SCHEMA}, text string"
    return annotated_docs.mapInArrow(partial(_remove_duplicate_windows, window), schema)


def _find_first_occurrences(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each window, return the index of the first window in the same text with the same hash."""
    codes = (
        pa.array(hashes + rows.astype(np.uint64)).dictionary_encode().indices.to_numpy()
    )
    # Dictionary codes are assigned in order of first appearance, so each new code raises the running maximum.
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[codes]


def _hash_windows(window: int, texts: pa.Array) -> tuple[np.ndarray, ...]:
    words = Words.split(texts)
    windows = words.windows(window)
    rows = offsets_to_row_indices(windows.offsets)
    return (
        rows,
        windows.starts - words.offsets[rows],
        words.hashes(windows),
        words.hashes(windows, seed=1),
    )


def _remove_duplicate_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in pieces(batches):
        words = Words.split(chunk["text"])
        windows = words.windows(
            window, of_texts=chunk["places"].is_valid().to_numpy(zero_copy_only=False)
        )
        duplicate_positions, rows = list_view(chunk["places"])
        is_duplicate = np.zeros(len(windows.starts), bool)
        is_duplicate[windows.offsets[rows] + duplicate_positions] = True
        # When a window repeats within a text, only its first occurrence is guaranteed to be marked.
        is_duplicate = is_duplicate[
            _find_first_occurrences(
                words.hashes(windows), offsets_to_row_indices(windows.offsets)
            )
        ]
        removed = Intervals.covering(
            windows.starts[is_duplicate], window, words.offsets
        )

        # Extend each interval over trailing whitespace, up to the next word or the end of its text.
        _, bounds = byte_view(chunk["text"])
        byte_offsets = np.append(words.positions, bounds[-1])
        ends = np.minimum(
            byte_offsets[removed.ends],
            bounds[offsets_to_row_indices(removed.offsets) + 1],
        )
        remaining_text = Intervals(
            byte_offsets[removed.starts], ends, removed.offsets
        ).cut_from(chunk["text"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": removed.sizes(),
                "removed": removed.spans(words.offsets),
                "text": remaining_text.view(pa.string()),
            }
        )
