"""Vectorized word splitting and n-gram hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfspark.llm.arrays import (
    binary_array,
    byte_view,
    list_array,
    mix64,
    sizes_to_offsets,
    rabin_karp,
    concat_ranges,
)

# Supported word separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_BLOCK = 8
_PREFIX_BYTE_MASKS = np.array(
    [256**count - 1 for count in range(_BLOCK + 1)], np.uint64
)


@dataclass(frozen=True)
class Windows:
    """Sliding windows of words (n-grams) over a batch of texts.

    Attributes:
        starts: the index of each window's first word within the batch.
        lengths: the number of words in each window.
        offsets: the index of each text's first window.
    """

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words.

    Attributes:
        data: the bytes of the batch, padded with one trailing block of zeros.
        positions, sizes: the byte offset and byte length of each word.
        offsets: the index of each text's first word.
    """

    data: np.ndarray
    positions: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ) -> Words:
        """Split texts into non-empty words on any byte in ``separators``; ``lower`` lowercases ASCII only."""
        data, text_offsets = byte_view(pc.ascii_lower(texts) if lower else texts)
        word_byte_table = bytes(code not in separators for code in range(256))
        is_word_byte = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
        mid_word = np.zeros(len(data) + 1, bool)
        mid_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        mid_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~mid_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~mid_word[1:]) + 1
        return cls(
            np.pad(data, (0, _BLOCK)),
            starts,
            ends - starts,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(
        self,
        window_size: int,
        keep_short: bool = False,
        of_texts: np.ndarray | bool = True,
    ) -> Windows:
        """Return every window of ``window_size`` consecutive words within each text.

        With ``keep_short``, a non-empty text with fewer words produces a single window.
        """
        word_counts = self.counts * of_texts
        windows_per_text = np.maximum(
            word_counts - window_size + 1, (word_counts > 0) & keep_short
        )
        lengths = np.repeat(np.minimum(word_counts, window_size), windows_per_text)
        return Windows(
            concat_ranges(self.offsets[:-1], windows_per_text),
            lengths,
            sizes_to_offsets(windows_per_text),
        )

    def hashes(self, windows: Windows, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each window's words. Different seeds give independent hashes."""
        blocks, remaining_bytes, offsets = self._blocks
        prefix_sums = np.zeros(len(blocks) + 1, np.uint64)
        np.cumsum(
            mix64(blocks ^ mix64(remaining_bytes + np.uint64(seed << 32))),
            out=prefix_sums[1:],
        )
        return rabin_karp(
            np.diff(prefix_sums[offsets]), windows.starts, windows.lengths
        )

    def lists(self, starts: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return the given word ranges as lists of strings."""
        word_indices = concat_ranges(starts, lengths)
        sizes = self.sizes[word_indices]
        words = binary_array(
            self.data[concat_ranges(self.positions[word_indices], sizes)],
            sizes_to_offsets(sizes),
        )
        return list_array(words.view(pa.string()), sizes_to_offsets(lengths))

    @cached_property
    def _blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words as 64-bit blocks, each block's byte distance to the end of its word, and per-word block offsets."""
        counts = (self.sizes + _BLOCK - 1) // _BLOCK
        offsets = sizes_to_offsets(counts)
        starts = np.arange(0, offsets[-1] * _BLOCK, _BLOCK) + np.repeat(
            self.positions - offsets[:-1] * _BLOCK, counts
        )
        remaining = np.repeat(self.positions + self.sizes, counts) - starts
        sliding_view = np.ndarray(
            len(self.data) - _BLOCK, "<u8", self.data, strides=(1,)
        )
        return (
            sliding_view[starts] & _PREFIX_BYTE_MASKS.take(remaining, mode="clip"),
            remaining.view(np.uint64),
            offsets,
        )
