"""Exact token counting that minimizes calls to the tokenizer's merge step.

A vocabulary entry does not always encode to a single token, because the merge rules may never produce
it. Each entry is therefore encoded on its own up front to find the single-token entries. Pre-tokens
that match one of these count as 1; only the rest are encoded, each once per batch.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.arrays import pieces, row_sums
from shelfspark.llm.corpus import select_texts
from shelfspark.llm.pretokens import (
    VALIDATION_TEXT,
    SPACE_MARK,
    PreTokenizer,
    chunk_texts,
)

TOKEN_LIMIT = 4096

# Larger batches contain more repeated words, so they benefit more from deduplication.
_MAX_BATCH_BYTES = 16 * 1024**2
_MERGES_PER_CALL = 10_000


class SentencePieceCounter:
    """Token counter backed by a SentencePiece model.

    Raises:
        ValueError: if the model's normalizer alters text, or the model lacks byte fallback or has
            pieces that cross word boundaries.
    """

    def __init__(self, model_proto: bytes):
        self._processor = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto
        )
        vocabulary = processor.id_to_piece(list(range(processor.get_piece_size())))
        if (
            processor.normalize(VALIDATION_TEXT)
            != f" {VALIDATION_TEXT}".replace(" ", SPACE_MARK)
            or not processor.is_byte(processor.piece_to_id("<0x00>"))
            or any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in vocabulary)
        ):
            raise ValueError(
                "the model must keep text as it is, fall back to bytes and start a piece at each word"
            )
        words = [
            piece.replace(SPACE_MARK, " ")
            for piece in vocabulary
            if piece.startswith(SPACE_MARK)
        ]
        self.whole = frozenset(
            word for word, count in zip(words, self._merge(words)) if count == 1
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        # SentencePiece prepends a space to every non-empty text.
        chunks = chunk_texts(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        )
        uncached_indices = [
            i for i, word in enumerate(chunks.distinct) if word not in self.whole
        ]
        counts = np.ones(len(chunks.distinct), np.int32)
        counts[uncached_indices] = list(
            self._merge([chunks.distinct[i] for i in uncached_indices])
        )
        return row_sums(counts[chunks.codes], chunks.offsets)

    def _merge(self, words: list[str]) -> Iterator[int]:
        for start in range(0, len(words), _MERGES_PER_CALL):
            unprefixed_words = [
                word[1:] for word in words[start : start + _MERGES_PER_CALL]
            ]
            yield from map(len, self._processor.encode(unprefixed_words, num_threads=1))


class PreTokenCounter:
    """Token counter backed by a Hugging Face ``tokenizers`` JSON definition."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._pre_tokenizer = PreTokenizer(config)
        self._model = tokenizers.Tokenizer.from_str(tokenizer_json).model
        suffix = config["model"].get("end_of_word_suffix") or ""
        words = {token.removesuffix(suffix) for token in config["model"]["vocab"]}
        self.whole = frozenset(
            word for word in words if len(self._model.tokenize(word)) == 1
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        chunks = chunk_texts(texts)
        pre_tokens = self._pre_tokenizer.split(chunks.distinct)
        counts = [
            (
                1
                if isinstance(pre_token, int) or pre_token in self.whole
                else len(self._model.tokenize(pre_token))
            )
            for pre_token in pre_tokens.distinct
        ]
        tokens_per_chunk = row_sums(
            np.array(counts, np.int32)[pre_tokens.codes], pre_tokens.offsets
        )
        return row_sums(tokens_per_chunk[chunks.codes], chunks.offsets)


def load_counter(path: str | Path) -> SentencePieceCounter | PreTokenCounter:
    """Load a ``.json`` or ``.model`` tokenizer and precompute its single-token vocabulary entries.

    Executors do not need a copy of the file.
    """
    path = Path(path)
    return (
        PreTokenCounter(path.read_text("utf-8"))
        if path.suffix == ".json"
        else SentencePieceCounter(path.read_bytes())
    )


def count_tokens(
    docs: DataFrame, tokenizer_path: str | Path, token_limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Count the tokens in each document, excluding BOS and EOS tokens, without a shuffle.

    Counts match the tokenizer's own library, and texts are never truncated. Null and empty texts count
    as 0. Each row is counted independently, even if its id is null or duplicated, and other columns are
    ignored. Empty input produces an empty result.

    Returns:
        One row per input row with ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``,
        which is true when ``n_tokens`` exceeds ``token_limit``.
    """
    counter = load_counter(tokenizer_path)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, _MAX_BATCH_BYTES):
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(counter.count(batch["text"]))
            )

    n_bytes = F.octet_length("text").cast("long")
    texts_df = select_texts(docs).withColumns(
        {"n_bytes": n_bytes, "text": F.make_valid_utf8("text")}
    )
    counts_df = texts_df.mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > token_limit)
