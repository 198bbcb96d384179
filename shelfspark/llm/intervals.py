"""Merge matched windows into maximal intervals and remove those intervals from texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfspark.llm.arrays import (
    binary_array,
    byte_view,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    run_start_mask,
)

SPANS_SCHEMA = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class Intervals:
    """Sorted, disjoint intervals over the words or bytes of a batch, grouped by text using ``offsets``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def covering(
        cls, starts: np.ndarray, length: int, text_offsets: np.ndarray
    ) -> Intervals:
        """Merge overlapping or adjacent windows without crossing text boundaries. ``starts`` must be sorted."""
        is_start = run_start_mask(np.searchsorted(text_offsets, starts, side="right"))
        is_start[1:] |= np.diff(starts) > length
        return cls(
            starts[is_start],
            starts[np.roll(is_start, -1)] + length,
            np.searchsorted(starts[is_start], text_offsets),
        )

    def sizes(self) -> np.ndarray:
        """Return the total interval length for each text."""
        return row_sums(self.ends - self.starts, self.offsets)

    def spans(self, text_offsets: np.ndarray) -> pa.ListArray:
        """Return each text's intervals relative to the start of that text."""
        text_starts = np.repeat(text_offsets[:-1], np.diff(self.offsets))
        pairs = pa.StructArray.from_arrays(
            [self.starts - text_starts, self.ends - text_starts], ["start", "end"]
        )
        return list_array(pairs, self.offsets)

    def cut_from(self, texts: pa.Array) -> pa.Array:
        """Return the bytes of each text with these byte intervals removed."""
        data, text_offsets = byte_view(texts)
        remaining_bytes = np.delete(
            data, concat_ranges(self.starts, self.ends - self.starts)
        )
        return binary_array(
            remaining_bytes, text_offsets - sizes_to_offsets(self.sizes())
        )
