"""Split texts into pre-tokens, the units that a tokenizer encodes independently."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers

from shelfspark.llm.arrays import binary_array, byte_view, sizes_to_offsets

# SentencePiece encodes a space as this character and treats the character as a space.
SPACE_MARK = "\u2581"

# The last two UTF-8 bytes of the space mark and of every non-ASCII whitespace character.
_WHITESPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace() or char == SPACE_MARK
]

# A tokenizer must produce the same pre-tokens for this text with and without chunking.
VALIDATION_TEXT = (
    "It's  a\n test ,of 12 345 spaces\u00a0 and\t marks: \u00e9 \u0301x ' s\r\n end "
)


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


@dataclass(frozen=True)
class DictEncodedSequences:
    """Dictionary-encoded string sequences, so that each distinct string is stored and processed once.

    Attributes:
        distinct: the dictionary of strings. Among pre-tokens, an added token is represented by its id.
        codes: the concatenated sequences, as indices into ``distinct``.
        offsets: the start offset of each sequence in ``codes``.
    """

    distinct: list[str | int]
    codes: np.ndarray
    offsets: np.ndarray


def chunk_texts(texts: pa.Array) -> DictEncodedSequences:
    """Split texts before each space that follows a visible character, unless the space ends the text."""
    data, text_offsets = byte_view(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] > ord(" "))
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data > 127))
    suffixes = data[multibyte_ends - 1].astype(np.uint16) << 8 | data[multibyte_ends]
    is_boundary[multibyte_ends[np.isin(suffixes, _WHITESPACE_SUFFIXES)] + 1] = False
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    encoded = binary_array(data, chunk_offsets).view(pa.string()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return DictEncodedSequences(
        distinct,
        encoded.indices.to_numpy(),
        np.searchsorted(chunk_offsets, text_offsets),
    )


class PreTokenizer:
    """The ``tokenizers`` pipeline stages that run before the model: added tokens, normaliser and pre-tokenizer.

    Raises:
        ValueError: if these stages depend on context across the chunk boundaries of :func:`chunk_texts`.
    """

    def __init__(self, config: dict):
        tokenizer = tokenizers.Tokenizer.from_str(json.dumps(config))
        self._normaliser = tokenizer.normalizer or tokenizers.normalizers.Sequence([])
        self._splitter = tokenizer.pre_tokenizer or tokenizers.pre_tokenizers.Sequence(
            []
        )
        added_tokens = config["added_tokens"]
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        unsupported_flags = ("lstrip", "rstrip", "single_word", "normalized")
        if any(
            " " in token["content"] or any(token[flag] for flag in unsupported_flags)
            for token in added_tokens
        ):
            raise ValueError(
                "added tokens must have no spaces and be matched exactly as they are written"
            )
        chunks = chunk_texts(pa.array([VALIDATION_TEXT]))
        if [
            pretoken
            for code in chunks.codes
            for pretoken in self._split(chunks.distinct[code])
        ] != self._split(VALIDATION_TEXT):
            raise ValueError(
                "the tokenizer's pre-tokens must not reach across the space before a word"
            )

    def split(self, chunks: list[str]) -> DictEncodedSequences:
        """Return the dictionary-encoded pre-tokens of each chunk."""
        dictionary: dict[str | int, int] = {}
        codes, counts = [], []
        for text in chunks:
            pretokens = self._split(text)
            counts.append(len(pretokens))
            codes += [
                dictionary.setdefault(pretoken, len(dictionary))
                for pretoken in pretokens
            ]
        return DictEncodedSequences(
            list(dictionary), np.array(codes, np.int32), sizes_to_offsets(counts)
        )

    def _split(self, text: str) -> list[str | int]:
        pretokens: list[str | int] = []
        for part in self._added_pattern.split(text):
            if part in self._added:
                pretokens.append(self._added[part])
            elif part:
                pretokens += [
                    pretoken
                    for pretoken, _ in self._splitter.pre_tokenize_str(
                        self._normaliser.normalize_str(part)
                    )
                ]
        return pretokens
