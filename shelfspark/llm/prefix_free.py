"""Prefix-free parsing and the suffix sorting built on it (Boucher et al., 2019).

A trigger is a fixed-width string selected by a rolling hash of its content alone. A phrase runs from
the start of one trigger to the end of the next, so adjacent phrases overlap by one trigger. A phrase's
body is the part before its closing trigger. No phrase suffix that starts in a body is a prefix of
another. Text suffixes can therefore be sorted by their phrase suffixes, with ties broken by the
suffixes of the parse that start at the next phrase.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfspark.llm.arrays import (
    ODD_MULTIPLIER,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
)

_NGRAM_BYTES = 7
_MAX_BODY_BYTES = 62


@dataclass(frozen=True)
class PrefixFreeParser:
    """A parser for which every ``depth``-byte string contains the whole phrase after the one it starts in.

    A window is a trigger if the minimum rolling hash of its 7-byte n-grams is at its first or last n-gram
    (a closed syncmer; Edgar, 2021). Unlike modulo-based trigger selection, this bounds the body length.
    """

    depth: int

    def __post_init__(self) -> None:
        if self.max_body < 1:
            raise ValueError(f"strings must have at least {_NGRAM_BYTES + 3} bytes")

    @property
    def max_body(self) -> int:
        """Maximum distance in bytes between consecutive triggers."""
        return min((self.depth - _NGRAM_BYTES) // 3, _MAX_BODY_BYTES)

    @property
    def width(self) -> int:
        """Trigger length in bytes."""
        return self.max_body + _NGRAM_BYTES

    def triggers(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and text index of each trigger in a batch of texts."""
        if len(data) < self.width:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        padded = np.append(data, np.uint8(0))
        ngrams = (
            np.ndarray(len(data) - _NGRAM_BYTES + 1, "<u8", padded, strides=(1,)) << 8
        )
        hashes = (ngrams * np.uint64(ODD_MULTIPLIER) >> 32).astype(np.uint32)
        window_min, span = hashes, 0
        while span < self.max_body:
            step = min(span + 1, self.max_body - span)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            span = span + step
        starts = np.flatnonzero(
            (hashes[:-span] == window_min) | (hashes[span:] == window_min)
        )
        rows = np.searchsorted(text_offsets, starts, side="right") - 1
        in_bounds = starts + self.width <= text_offsets[rows + 1]
        return starts[in_bounds], rows[in_bounds]


@dataclass(frozen=True)
class PhraseContexts:
    """Phrase occurrences, each with enough trailing context to sort its suffixes.

    Attributes:
        matrix: one zero-padded row of bytes per occurrence, with its closing trigger at column ``max_body``.
        bodies: number of bytes before that column in each row; each of these bytes starts one suffix.
        tails: number of bytes from that column on in each row; ``depth - 1`` unless the text ends sooner.
    """

    parsing: PrefixFreeParser
    matrix: np.ndarray
    bodies: np.ndarray
    tails: np.ndarray

    @classmethod
    def cut(
        cls,
        parser: PrefixFreeParser,
        data: np.ndarray,
        starts: np.ndarray,
        bodies: np.ndarray,
        ends: np.ndarray,
    ):
        """Extract the occurrences whose bodies begin at ``starts`` and whose texts end at ``ends``."""
        left, right = parser.max_body, parser.depth - 1
        tails = np.minimum(ends - starts - bodies, right)
        matrix = sliding_window_view(np.pad(data, (left, right)), left + right)[
            starts + bodies
        ]
        contexts = cls(parser, matrix, bodies, tails)
        matrix *= contexts.filled()
        return contexts

    def filled(self) -> np.ndarray:
        """Return a mask of the matrix cells that contain text rather than padding."""
        columns = np.arange(self.matrix.shape[1]) - self.parsing.max_body
        return (columns >= -self.bodies[:, None]) & (columns < self.tails[:, None])

    def take(self, rows: np.ndarray) -> PhraseContexts:
        """Return the occurrences at the given row indices."""
        return PhraseContexts(
            self.parsing, self.matrix[rows], self.bodies[rows], self.tails[rows]
        )

    def distinct(self) -> np.ndarray:
        """Return the index of the first occurrence of each distinct context, in ascending order."""
        return np.sort(
            np.unique(
                _build_sort_keys(self.matrix, self.bodies, self.tails),
                return_index=True,
            )[1]
        )

    def sorted_suffixes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort the suffixes of at least ``depth`` bytes by their first ``depth`` bytes.

        Returns:
            Each suffix's occurrence index, its offset in the body, and whether it differs from the previous one.
        """
        depth = self.parsing.depth
        counts = np.clip(self.bodies + self.tails - depth + 1, 0, self.bodies)
        rows = offsets_to_row_indices(sizes_to_offsets(counts))
        offsets = concat_ranges(np.zeros_like(counts), counts)
        dict_ranks = self._dictionary_ranks(rows, offsets)
        parse_ranks, lcp = self._parse_ranks()
        order = np.argsort(dict_ranks * len(parse_ranks) + parse_ranks[rows])
        rows, offsets = rows[order], offsets[order]

        # Two suffixes with n equal body bytes are equal if their parse suffixes share a prefix of depth - n bytes.
        required_lcp = depth - np.arange(self.parsing.max_body + 1)
        classes = np.cumsum(lcp < required_lcp[:, None], axis=1, dtype=np.int32)
        return (
            rows,
            offsets,
            run_start_mask(
                dict_ranks[order],
                classes[self.bodies[rows] - offsets, parse_ranks[rows]],
            ),
        )

    def _dictionary_ranks(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rank the given phrase suffixes in the suffix array of the distinct phrases; equal suffixes share a rank."""
        max_body = self.parsing.max_body
        max_phrase = self.parsing.max_body + self.parsing.width
        keys = _build_sort_keys(self.matrix[:, :max_phrase], self.bodies)
        _, entries, phrase_ids = np.unique(keys, return_index=True, return_inverse=True)
        bodies = self.bodies[entries]
        suffix_offsets = sizes_to_offsets(bodies)
        windows = sliding_window_view(
            np.pad(self.matrix[entries, :max_phrase], ((0, 0), (0, max_body))),
            max_phrase,
            axis=1,
        )
        suffixes = windows[
            offsets_to_row_indices(suffix_offsets),
            concat_ranges(max_body - bodies, bodies),
        ]
        _, ranks = np.unique(_build_sort_keys(suffixes), return_inverse=True)
        return ranks[suffix_offsets[phrase_ids[rows]] + offsets]

    def _parse_ranks(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each occurrence's rank in the parse's suffix array, and the longest common prefix (LCP) array.

        LCP lengths are in bytes. Phrases are prefix-free, so comparing them one by one equals comparing their bytes.
        """
        tail_bytes = self.matrix[:, self.parsing.max_body :]
        order = np.argsort(_build_sort_keys(tail_bytes, self.tails))
        tail_bytes = tail_bytes[order]
        tails = self.tails[order]
        padded_lcp = np.logical_and.accumulate(
            tail_bytes[1:] == tail_bytes[:-1], axis=1
        ).sum(axis=1)
        return np.argsort(order), np.append(
            0, np.minimum(padded_lcp, np.minimum(tails[1:], tails[:-1]))
        )


def _build_sort_keys(matrix: np.ndarray, *lengths: np.ndarray) -> np.ndarray:
    """Convert byte rows to sort keys. ``lengths`` break ties, distinguishing padding from real zero bytes."""
    key_bytes = np.hstack(
        [matrix, *[column.astype(">u4")[:, None].view(np.uint8) for column in lengths]]
    )
    return np.ascontiguousarray(key_bytes).view(f"S{key_bytes.shape[1]}")[:, 0]
