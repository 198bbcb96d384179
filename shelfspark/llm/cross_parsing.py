"""Cross parsing (Ziv and Merhav, 1993): greedily split a text into the longest substrings found in a sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfspark.llm.arrays import byte_view, sizes_to_offsets, concat_ranges, row_sums

_SPACE = ord(" ")
_PADDING = 0

# Map every ASCII byte except lowercase letters to a space, which frees the zero byte for padding.
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).islower() else _SPACE for code in range(256)
)

_LANE_BYTES = 256


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts, collapse runs of ASCII non-letters to single spaces, and return the bytes and offsets."""
    data, offsets = byte_view(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    is_repeated_space = np.zeros(len(data) + 1, bool)
    is_repeated_space[1:-1] = (data[1:] == _SPACE) & (data[:-1] == _SPACE)
    is_repeated_space[offsets] = False
    return data[~is_repeated_space[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_repeated_space), offsets
    )


@dataclass(frozen=True)
class Lanes:
    """Texts split into fixed-length segments (lanes) for vectorised parsing.

    Each lane starts a new phrase, which adds at most one phrase per lane for any sample.

    Attributes:
        steps: byte matrix indexed by step, then lane.
        offsets: index of the first lane of each text.
        sizes: length of each normalised text in bytes.
    """

    steps: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Lanes:
        """Normalise texts and split them into padded lanes."""
        data, byte_offsets = normalise(texts)
        sizes = np.diff(byte_offsets)
        lane_offsets = sizes_to_offsets(-(-sizes // _LANE_BYTES))
        padded = np.full(lane_offsets[-1] * _LANE_BYTES, _PADDING, np.uint8)
        padded[concat_ranges(lane_offsets[:-1] * _LANE_BYTES, sizes)] = data
        return cls(padded.reshape(-1, _LANE_BYTES).T.copy(), lane_offsets, sizes)


def suffix_automaton(sample: bytes) -> np.ndarray:
    """Build the suffix automaton that matches the substrings of ``sample``, as (state, byte, next state) rows.

    State 0 is the initial state. There are at most two states and three transitions per byte (Blumer et al., 1985).
    """
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    return np.array(
        [
            (state, *edge)
            for state, edges in enumerate(transitions)
            for edge in edges.items()
        ],
        np.int32,
    )


def count_phrases(automaton: np.ndarray, lanes: Lanes) -> np.ndarray:
    """Count the longest-match phrases in each text. A byte missing from the sample counts as one phrase."""
    sources, labels, targets = automaton.T
    alphabet = labels[sources == 0]
    width = len(alphabet) + 2
    byte_to_column = np.full(256, width - 2, np.int32)
    byte_to_column[alphabet], byte_to_column[_PADDING] = (
        np.arange(len(alphabet)),
        width - 1,
    )

    # Missing transitions fall back to the leading rows, which mark the start of a new phrase with that byte.
    # Those rows copy the states reached after one byte. Entries are row offsets into the flattened table.
    transitions = np.empty((width + targets.max() + 1, width), np.int32)
    transitions[:] = np.arange(width) * width
    transitions[sources + width, byte_to_column[labels]] = (targets + width) * width
    transitions[: len(alphabet)] = transitions[targets[sources == 0] + width]

    states = np.full(lanes.steps.shape[1], (width - 1) * width, np.int32)
    phrase_counts = np.zeros_like(states)
    for step_bytes in lanes.steps:
        states = transitions.take(states + byte_to_column.take(step_bytes))
        phrase_counts += states < (width - 1) * width
    return row_sums(phrase_counts, lanes.offsets)
