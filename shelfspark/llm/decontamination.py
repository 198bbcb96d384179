"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each benchmark window is represented as a set of word shingles with their offsets. Any document span
that meets the containment threshold must contain one of the window's rarest shingles (its prefix);
for full containment, the prefix is a single shingle. Only prefix shingles are joined with the corpus,
and each candidate that passes the length and position filters is verified word by word.

Document shingles are prefiltered with a fixed-size Bloom filter before any shuffle. The filter has no
false negatives, so a larger benchmark raises the false positive rate but never causes missed matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfspark.llm import arrays
from shelfspark.llm.corpus import (
    DOC_KEY,
    select_keyed_rows,
    select_keyed_texts,
    checkpoint,
    text_or_empty,
)
from shelfspark.llm.words import NON_ALPHANUMERIC, Words
from shelfspark.operators.lookup import join_lookup

_CANDIDATE_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in (
            "doc_id",
            *DOC_KEY,
            "n_words",
            "shingle",
            "position",
            "context_start",
        )
    }
    | {"context": pa.list_(pa.string())}
)
_CANDIDATES_PER_BATCH = 20_000


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for detecting overlap between documents and a benchmark.

    Attributes:
        window_words: words per window; a shorter, non-empty item forms a single window.
        shingle_words: words per shingle; a shorter window forms a single shingle.
        containment_percent: percentage of a window's shingles that must match at their offsets; 100 is an exact match.
        contaminated_percent: minimum percentage of matched words for a document to be flagged as contaminated.
        filter_bits: Bloom filter size in bits, which bounds the data collected to the driver and sent to tasks.
    """

    window_words: int = 13
    shingle_words: int = 4
    containment_percent: int = 100
    contaminated_percent: int = 5
    filter_bits: int = 2**26

    def __post_init__(self) -> None:
        if not 0 < self.shingle_words <= self.window_words:
            raise ValueError(
                "a shingle must have at least one word and fit into a window"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find the word spans in each document that match a benchmark window.

    Words are runs of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.

    Null and empty texts in either input have no words, and an empty benchmark matches nothing. Each row is
    evaluated on its text alone, even if its id is null or duplicated. Matched item ids are deduplicated;
    an item with a null id still matches but is not listed. Other columns are ignored.
    Long texts are not truncated, and an empty corpus produces an empty result.

    Args:
        benchmark: DataFrame with ``item_id`` and ``text`` columns.

    Returns:
        One row per input row, with ``doc_id``, ``n_words``, ``n_hit``, ``hits`` (merged intervals of word
        indices, zero-based and end-exclusive), ``item_ids`` (sorted strings) and ``contaminated``.
    """
    word_counts, hits = _find_contamination(docs, benchmark, overlap)
    joined = word_counts.join(hits.drop("n_words"), DOC_KEY, "left").withColumn(
        "hit", F.coalesce("hit", F.array())
    )
    starts = F.expr("filter(hit, (word, i) -> i = 0 OR hit[i - 1] < word - 1)")
    ends = F.expr(
        "transform(filter(hit, (word, i) -> i + 1 = size(hit) OR hit[i + 1] > word + 1), word -> word + 1)"
    )
    return joined.select(
        "doc_id",
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        F.arrays_zip(starts.alias("start"), ends.alias("end")).alias("hits"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving all columns."""
    _, hits = _find_contamination(docs, benchmark, overlap)
    contaminated_keys = checkpoint(hits.where("contaminated").select(DOC_KEY))
    return (
        select_keyed_rows(docs)
        .join(contaminated_keys, DOC_KEY, "left_anti")
        .select("row.*")
    )


@dataclass(frozen=True)
class _ShingleFilter:
    """Single-hash Bloom filter over shingles. Stores the non-zero 64-bit cells and the shingle lengths to scan for."""

    n_cells: int
    cells: np.ndarray
    bits: np.ndarray
    lengths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame, overlap: OverlapConfig) -> _ShingleFilter:
        n_cells = max(1, overlap.filter_bits // 64)
        by_cell = shingles.groupBy(
            F.expr(f"shiftrightunsigned(shingle, 6) % {n_cells} AS cell")
        )
        cells = by_cell.agg(
            F.expr("bit_or(shiftleft(1L, int(shingle & 63))) AS bits")
        ).toArrow()
        lengths = [row.span for row in shingles.select("span").distinct().collect()]
        return cls(
            n_cells,
            cells["cell"].to_numpy(),
            cells["bits"].to_numpy().view(np.uint64),
            sorted(lengths),
        )

    def scan(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray]]:
        """Yield each input chunk, its words, and the stacked starts, lengths and hashes of shingles passing the filter."""
        bitmap = np.zeros(self.n_cells, np.uint64)
        bitmap[self.cells] = self.bits
        for chunk in arrays.pieces(batches):
            words = _split(chunk["text"])
            matches = [np.zeros((3, 0), np.int64)]
            for windows in map(words.windows, self.lengths):
                hashes = words.hashes(windows)
                passed = np.flatnonzero(
                    bitmap[((hashes >> 6) % self.n_cells).view(np.int64)]
                    >> (hashes & 63)
                    & 1
                )
                matches.append(
                    np.stack(
                        [
                            windows.starts[passed],
                            windows.lengths[passed],
                            hashes[passed].view(np.int64),
                        ]
                    )
                )
            yield chunk, words, np.hstack(matches)


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return word counts for all rows, and the matched word indices and item ids for documents with a match."""
    keyed_docs = select_keyed_texts(docs)
    prefixes = checkpoint(
        _select_prefix_shingles(
            _build_benchmark_windows(benchmark, overlap), keyed_docs, overlap
        )
    )
    generate_candidates = partial(
        _generate_candidates, _ShingleFilter.of(prefixes, overlap), overlap
    )
    scanned = checkpoint(
        keyed_docs.mapInArrow(generate_candidates, from_arrow_schema(_CANDIDATE_SCHEMA))
    )

    candidates = scanned.where("shingle IS NOT NULL")
    matches = join_lookup(
        candidates, prefixes, ["shingle"], "inner", spread_by=["id_key", "position"]
    )
    in_bounds = matches.withColumn("start", F.expr("position - offset")).where(
        "n_words >= size(words) AND start BETWEEN 0 AND n_words - size(words)"
    )
    match_sql = "slice(context, int(greatest(start - context_start, 0)) + i, span) = slice(words, i, span)"
    verified = in_bounds.where(
        f"size(filter(sequence(1, size(words) - span + 1), i -> {match_sql})) >= needed"
    )
    hits = verified.groupBy(*DOC_KEY, "n_words").agg(
        F.expr(
            "sort_array(array_distinct(flatten(collect_set(sequence(start, start + size(words) - 1))))) AS hit"
        ),
        F.expr(
            "sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
        ),
    )
    is_contaminated = F.expr(
        f"100L * size(hit) >= {overlap.contaminated_percent} * n_words"
    )
    word_counts = scanned.where("shingle IS NULL").select("doc_id", *DOC_KEY, "n_words")
    return word_counts, hits.withColumn("contaminated", is_contaminated)


def _split(texts: pa.Array) -> Words:
    return Words.split(texts, NON_ALPHANUMERIC, lower=True)


def _build_benchmark_windows(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return the distinct benchmark windows with their ``words``, hashed ``shingles`` and ``item_ids``."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.pieces(batches, arrays.SLICE_BYTES // overlap.window_words):
            words = _split(chunk["text"])
            windows = words.windows(overlap.window_words, keep_short=True)
            shingles = words.windows(overlap.shingle_words, keep_short=True)
            item_indices = arrays.offsets_to_row_indices(windows.offsets)
            first_shingle_indices = (
                shingles.offsets[item_indices]
                + windows.starts
                - words.offsets[item_indices]
            )
            shingle_counts = np.maximum(windows.lengths - overlap.shingle_words + 1, 1)
            hashes = words.hashes(shingles).view(np.int64)[
                arrays.concat_ranges(first_shingle_indices, shingle_counts)
            ]
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"].take(item_indices),
                    "words": words.lists(windows.starts, windows.lengths),
                    "shingles": arrays.list_array(
                        hashes, arrays.sizes_to_offsets(shingle_counts)
                    ),
                }
            )

    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), text_or_empty().alias("text")
    )
    windows = items.mapInArrow(
        extract_windows, "item_id string, words array<string>, shingles array<long>"
    )
    return checkpoint(
        windows.groupBy("words", "shingles").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
    )


def _select_prefix_shingles(
    windows: DataFrame, docs: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Select enough of each window's rarest shingles, by corpus frequency, that every match contains at least one."""
    shingles = windows.selectExpr(
        "words",
        "item_ids",
        f"least(size(words), {overlap.shingle_words}) AS span",
        "size(shingles) AS n_shingles",
        f"(size(shingles) * {overlap.containment_percent} + 99) div 100 AS needed",
        "posexplode(shingles) AS (offset, shingle)",
    )
    shingle_filter = _ShingleFilter.of(shingles, overlap)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, (_, _, hashes) in shingle_filter.scan(batches):
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["shingle", "uses"]
            )

    partial_counts = docs.select("text").mapInArrow(
        count_shingles, "shingle long, uses long"
    )
    frequencies = checkpoint(
        partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    )
    rank = F.row_number().over(
        Window.partitionBy("words").orderBy(
            F.asc_nulls_first("uses"), "shingle", "offset"
        )
    )
    ranked = join_lookup(
        shingles, frequencies, ["shingle"], spread_by=["words"]
    ).withColumn("rarity", rank)
    # Drop prefix shingles that never occur in the corpus, since they cannot match.
    return ranked.where("rarity <= n_shingles - needed + 1 AND uses > 0").drop(
        "rarity", "uses", "n_shingles"
    )


def _generate_candidates(
    wanted: _ShingleFilter, overlap: OverlapConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one word count row (null shingle) per document, then one candidate row per shingle passing the filter.

    Each candidate includes the context words that a matching window could cover. A short shingle is an
    entire benchmark item, possibly a single very common word, so its context is limited to its own words.
    """
    for chunk, words, (all_starts, lengths, hashes) in wanted.scan(batches):
        doc_columns = {name: chunk[name] for name in ("doc_id", *DOC_KEY)} | {
            "n_words": pa.array(words.counts)
        }
        null_columns = {
            field.name: pa.nulls(len(chunk), field.type) for field in _CANDIDATE_SCHEMA
        }
        yield pa.record_batch(null_columns | doc_columns)
        for batch_slice in arrays.slices(np.ones_like(hashes), _CANDIDATES_PER_BATCH):
            starts = all_starts[batch_slice]
            row_indices = np.searchsorted(words.offsets, starts, side="right") - 1
            doc_starts = words.offsets[row_indices]
            window_lengths = np.where(
                lengths[batch_slice] < overlap.shingle_words,
                lengths[batch_slice],
                overlap.window_words,
            )
            context_starts = np.maximum(
                starts + lengths[batch_slice] - window_lengths, doc_starts
            )
            context_ends = np.minimum(
                starts + window_lengths, words.offsets[row_indices + 1]
            )
            yield pa.record_batch(
                {
                    **{
                        name: column.take(row_indices)
                        for name, column in doc_columns.items()
                    },
                    "shingle": hashes[batch_slice],
                    "position": starts - doc_starts,
                    "context_start": context_starts - doc_starts,
                    "context": words.lists(
                        context_starts, context_ends - context_starts
                    ),
                }
            )
