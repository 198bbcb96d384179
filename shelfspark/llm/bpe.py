"""Shuffle-free BPE encoding and decoding using the vocabulary of a ``tokenizers`` file.

Texts are pre-tokenized with the normaliser and splitter configured in the file. Merges are then applied
in rank order to all distinct pre-tokens in a batch at once, using a pair occurrence index.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm import arrays
from shelfspark.llm.corpus import select_texts
from shelfspark.llm.pair_index import NO_SYMBOL, MergeTable
from shelfspark.llm.pretokens import PreTokenizer, chunk_texts

# Each partition is indexed in batches of this many bytes of text to bound task memory.
MAX_BATCH_BYTES = 16 * 1024**2

_CHUNKS_PER_OUTPUT = 100_000
_TOKENS_PER_OUTPUT = 250_000
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


class Encoder:
    """Encodes texts as token ids.

    Raises:
        ValueError: if the model is not plain BPE with an optional end-of-word suffix.
    """

    def __init__(self, config: dict):
        model = config["model"]
        if model["type"] != "BPE" or any(
            model.get(option) for option in _UNSUPPORTED_OPTIONS
        ):
            raise ValueError(
                f"only BPE without {', '.join(_UNSUPPORTED_OPTIONS)} is supported"
            )
        vocabulary = model["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merge_rules = [
            [vocabulary[left], vocabulary[right], vocabulary[left + right]]
            for left, right in pairs
        ]
        self._merges = MergeTable.of(np.array(merge_rules, np.int32))
        self._inner = _build_char_id_lookup(vocabulary, "")
        self._final = _build_char_id_lookup(
            vocabulary, model.get("end_of_word_suffix") or ""
        )
        self._pre_tokenizer = PreTokenizer(config)

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text, in batches."""
        chunks = chunk_texts(texts)
        arrays.release_memory()
        pretokens = self._pre_tokenizer.split(chunks.distinct)
        # Strings use several times the memory of their symbols, so clear each list as soon as it is consumed.
        chunks.distinct.clear()
        symbols = self._symbols(pretokens.distinct)
        pretokens.distinct.clear()
        chunk_token_ids = _concat_lists(
            self._merge(symbols), pretokens.codes, pretokens.offsets
        )
        for row_slice in arrays.slices(np.diff(chunks.offsets), _CHUNKS_PER_OUTPUT):
            yield _concat_lists(
                chunk_token_ids,
                chunks.codes,
                chunks.offsets[row_slice.start : row_slice.stop + 1],
            )

    def _symbols(self, pretokens: list[str | int]) -> np.ndarray:
        """Map pre-tokens to initial symbol ids delimited by separators, dropping out-of-vocabulary characters."""
        added_tokens = {
            index: pretoken
            for index, pretoken in enumerate(pretokens)
            if isinstance(pretoken, int)
        }
        words = [
            "?" if isinstance(pretoken, int) else pretoken for pretoken in pretokens
        ]
        separators = arrays.sizes_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words)) + 1
        )
        code_points = np.frombuffer(
            " ".join(["", *words, ""]).encode("utf-32-le"), np.int32
        )
        symbols = self._inner[np.minimum(code_points, len(self._inner) - 1)]
        word_ends = separators[1:] - 1
        symbols[word_ends] = self._final.take(code_points[word_ends], mode="clip")
        symbols[word_ends[list(added_tokens)]] = list(added_tokens.values())
        keep_mask = symbols != NO_SYMBOL
        keep_mask[separators], symbols[separators] = True, NO_SYMBOL
        return symbols[keep_mask]

    def _merge(self, symbols: np.ndarray) -> pa.ListArray:
        separators = np.flatnonzero(symbols == NO_SYMBOL)
        self._merges.apply(symbols)
        token_positions = np.flatnonzero(symbols != NO_SYMBOL)
        return arrays.list_array(
            symbols[token_positions], np.searchsorted(token_positions, separators)
        )


class Decoder:
    """Decodes token ids to bytes: space-joined tokens by default, or the original bytes with a byte-level decoder.

    Raises:
        ValueError: if the config specifies any other decoder.
    """

    def __init__(self, config: dict):
        decoder_type = (config["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"the decoder {decoder_type} is not supported")
        tokens = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        tokens |= {token["id"]: token["content"] for token in config["added_tokens"]}
        alphabet = _build_byte_alphabet() if decoder_type else {}

        def token_to_bytes(token: str) -> bytes:
            return (
                bytes(map(alphabet.get, token))
                if alphabet.keys() >= set(token)
                else token.encode()
            )

        self._tokens = pa.array(
            [
                token_to_bytes(tokens[i]) if i in tokens else None
                for i in range(max(tokens) + 1)
            ]
        )
        self._separator = b"" if decoder_type else b" "

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, skipping null and unknown ids."""
        flat_ids = token_ids.flatten().fill_null(NO_SYMBOL).to_numpy()
        token_bytes = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = arrays.sizes_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        valid_offsets = arrays.sizes_to_offsets(
            token_bytes.is_valid().to_numpy(zero_copy_only=False)
        )
        return pc.binary_join(
            arrays.list_array(token_bytes.drop_null(), valid_offsets[offsets]),
            self._separator,
        )


def encode(
    docs: DataFrame,
    tokenizer_path: str | Path,
    with_decoded: bool = False,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Encode each text, matching the ``tokenizers`` library without adding special tokens.

    Null and empty texts produce no tokens. Encoding depends only on the text, even for null or duplicate
    ids, and other columns are ignored. Overlapping occurrences of a pair are merged left to right.
    Texts are never truncated, and an empty input produces an empty result.

    Args:
        with_decoded: also compute the ``decoded`` column of :func:`decode` in the same pass.

    Returns:
        One row per input row, with ``doc_id``, ``token_ids`` and ``n_tokens``.
    """
    config = _load_tokenizer_config(tokenizer_path)
    encoder = Encoder(config)
    decoder = Decoder(config) if with_decoded else None

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.pieces(
            _coalesce_batches(batches, batch_bytes), batch_bytes
        ):
            doc_ids = batch["doc_id"]
            for ids in encoder.encode(batch["text"]):
                out = pa.record_batch({"doc_id": doc_ids[: len(ids)], "token_ids": ids})
                doc_ids = doc_ids[len(ids) :]
                yield (
                    out.append_column("decoded", decoder.decode(ids))
                    if decoder
                    else out
                )

    utf8_df = select_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    df = utf8_df.mapInArrow(
        encode_batches,
        "doc_id long, token_ids array<int>" + (", decoded binary" if decoder else ""),
    )
    return (_cast_decoded_to_string(df) if decoder else df).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


def decode(encoded_df: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Decode ``token_ids``, matching the ``tokenizers`` library and keeping special tokens.

    A null or empty list decodes to an empty string, and null or unknown ids are skipped. Rows are decoded
    independently, and other columns are ignored.

    Returns:
        One row per input row, with ``doc_id`` and the ``decoded`` text.
    """
    decoder = Decoder(_load_tokenizer_config(tokenizer_path))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "decoded": decoder.decode(chunk["token_ids"]),
                    }
                )

    token_ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "cast(token_ids AS array<long>) AS token_ids"
    )
    return _cast_decoded_to_string(
        token_ids_df.mapInArrow(decode_batches, "doc_id long, decoded binary")
    )


def _load_tokenizer_config(tokenizer_path: str | Path) -> dict:
    return json.loads(Path(tokenizer_path).read_text("utf-8"))


def _cast_decoded_to_string(df: DataFrame) -> DataFrame:
    return df.withColumn("decoded", F.make_valid_utf8(F.col("decoded").cast("string")))


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches up to ``max_bytes``, since larger batches benefit more from word deduplication."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if buffer and buffer[0].nbytes + batch.nbytes > max_bytes:
            yield buffer.pop()
        buffer = [pa.concat_batches([*buffer, batch]) if buffer else batch]
    yield from buffer


def _concat_lists(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the lists selected by ``indices`` into one list per pair of consecutive ``offsets``."""
    selected = lists.take(indices[offsets[0] : offsets[-1]])
    return arrays.list_array(
        selected.values, selected.offsets.to_numpy()[offsets - offsets[0]]
    )


def _split_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    token_counts = batch["token_ids"].value_lengths().fill_null(0).to_numpy()
    return [
        batch[row_slice]
        for row_slice in arrays.slices(token_counts, _TOKENS_PER_OUTPUT)
    ]


def _build_char_id_lookup(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the id of its character plus ``suffix``. The last entry covers all higher code points."""
    char_ids = {
        ord(token[0]): token_id
        for token, token_id in vocabulary.items()
        if token and token[1:] == suffix
    }
    lookup = np.full(max(char_ids, default=0) + 2, NO_SYMBOL, np.int32)
    lookup[list(char_ids)] = list(char_ids.values())
    return lookup


def _build_byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes.

    Visible Latin-1 bytes represent themselves; the rest are assigned consecutive code points from U+0100.
    """
    invisible_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    visible_chars = {
        chr(byte): byte for byte in range(256) if byte not in invisible_bytes
    }
    return visible_chars | {
        chr(256 + index): byte for index, byte in enumerate(invisible_bytes)
    }
