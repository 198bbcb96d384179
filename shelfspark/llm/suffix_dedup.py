"""Deduplicate long byte substrings by suffix sorting on a prefix-free parse.

1. Parse the texts and count phrases across the corpus. A duplicate substring contains a complete
   phrase, so a suffix whose next phrase occurs only once is unique and needs no sorting.
2. The remaining data is highly repetitive, so keep only the earliest of identical parse segments.
   Partition their suffixes by the prefix of the parse suffix, and sort each partition using the
   suffix arrays of the dictionary and the parse.
3. In each run of equal suffixes, all but the earliest start a duplicate substring.

Hashes are used only for filtering and partitioning; every removal is verified by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm import arrays
from shelfspark.llm.corpus import (
    DOC_KEY,
    select_keyed_texts,
    checkpoint,
    build_and_checkpoint,
)
from shelfspark.llm.intervals import SPANS_SCHEMA, Intervals
from shelfspark.llm.prefix_free import PhraseContexts, PrefixFreeParser
from shelfspark.llm.repeats import find_duplicate_positions
from shelfspark.operators.lookup import plan_lookups

MIN_REPEAT_BYTES = 100
MAX_GROUP_SIZE = 50_000

# A phrase body's position is encoded as start * _POSITION_SCALE + length.
_POSITION_SCALE = 64

# A segment starts at a phrase whose trigger hash is lower than those of this many neighbours on each side.
_SEGMENT_RADIUS = 4

_CONTEXTS_PER_SORT = 10_000
_POSITION_COLUMNS = [*DOC_KEY, "start"]
_POSITION_SCHEMA = "id_key long, text_key long, start long"


def remove_duplicate_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_group: int = MAX_GROUP_SIZE,
    passes: int = 1,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that has an earlier occurrence.

    An earlier occurrence starts in an earlier document or at a lower offset in the same one. Occurrences
    may overlap, never span documents and are detected on the original input.

    Texts that are null, empty or shorter than ``min_bytes`` are unchanged, and identical rows count as one
    document. Null ids sort last, texts with the same id are ordered by hash, and other columns are ignored.
    Long texts are not truncated, and empty input returns an empty result.

    Args:
        max_group: maximum number of phrase occurrences with the same continuation to sort in one task. Larger
            groups are exploded into individual substrings, which does not affect the result.
        passes: number of scans used to count phrases; more passes need less shuffle space.

    Returns:
        One row per input row, with ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed`` intervals
        (zero-based, end exclusive) and ``kept``, which is binary because a removal can split a character.
    """
    parsing = PrefixFreeParser(min_bytes)
    keyed_docs = select_keyed_texts(docs)
    first_suffixes = build_and_checkpoint(
        keyed_docs, partial(_find_first_suffixes, parsing, max_group, passes)
    )
    annotated_docs = keyed_docs.join(first_suffixes, DOC_KEY, "left").drop(*DOC_KEY)
    schema = f"doc_id long, n_bytes long, n_removed long, removed {SPANS_SCHEMA}, kept binary"
    return annotated_docs.mapInArrow(
        partial(_remove_duplicate_spans, min_bytes), schema
    )


def _find_first_suffixes(
    parsing: PrefixFreeParser, max_group: int, passes: int, docs: DataFrame
) -> DataFrame:
    """Return each document's candidate phrase bodies (``places``) and their first-occurrence suffixes (``firsts``).

    Recording the suffixes to keep, rather than those to remove, lets every stage drop duplicates untracked.
    """
    extract_phrases = partial(_fingerprint_phrases, parsing)
    mean_body_length = parsing.max_body // 2 + 1
    candidate_bodies = find_duplicate_positions(
        docs,
        extract_phrases,
        bytes_per_occurrence=mean_body_length,
        with_earliest=True,
        passes=passes,
    )
    continuation_prefix = F.expr(
        f"substring(context, body, {parsing.depth - parsing.max_body + 1})"
    )
    contexts = checkpoint(
        docs.join(candidate_bodies, DOC_KEY)
        .mapInArrow(
            partial(_extract_segments, parsing),
            f"{_POSITION_SCHEMA}, bodies binary, text binary",
        )
        .groupBy("text", "bodies")
        .agg(F.min(F.struct(*_POSITION_COLUMNS)).alias("first"))
        .select("first.*", "bodies", "text")
        .mapInArrow(
            partial(_extract_contexts, parsing),
            f"{_POSITION_SCHEMA}, body int, context binary",
        )
        .withColumn("opening", F.xxhash64(continuation_prefix))
    )
    hot_keys = (
        contexts.groupBy("opening")
        .count()
        .filter(F.col("count") > max_group)
        .select("opening")
    )
    (hot_keys,) = plan_lookups(contexts, [(hot_keys, ["opening"])])
    first_suffixes = (
        hot_keys.join(contexts, "left_anti", _POSITION_COLUMNS)
        .repartition("opening")
        .sortWithinPartitions("opening")
        .mapInArrow(partial(_sort_suffixes, parsing), f"{_POSITION_SCHEMA}, mask long")
        .unionByName(
            _sort_oversized_groups(
                hot_keys.join(contexts, "left_semi", _POSITION_COLUMNS), parsing.depth
            )
        )
    )
    suffixes_by_doc = first_suffixes.groupBy(DOC_KEY).agg(
        F.collect_list(F.struct("start", "mask")).alias("firsts")
    )
    return candidate_bodies.join(suffixes_by_doc, DOC_KEY, "left")


def _fingerprint_phrases(
    parsing: PrefixFreeParser, texts: pa.Array
) -> tuple[np.ndarray, ...]:
    """Fingerprint each phrase between two triggers, paired with the position of the preceding phrase's body."""
    data, bounds = arrays.byte_view(texts)
    triggers, rows = parsing.triggers(data, bounds)
    prev_starts = np.where(
        arrays.run_start_mask(rows), bounds[rows], np.roll(triggers, 1)
    )
    complete_phrases = np.flatnonzero(
        (rows[:-1] == rows[1:]) & (prev_starts < triggers)[:-1]
    )
    starts = triggers[complete_phrases]
    prev_starts = prev_starts[complete_phrases]
    rows = rows[complete_phrases]
    fingerprints = arrays.rabin_karp(
        data, starts, triggers[complete_phrases + 1] + parsing.width - starts
    )
    return (
        rows,
        (prev_starts - bounds[rows]) * _POSITION_SCALE + starts - prev_starts,
        fingerprints,
        fingerprints,
    )


def _locate_phrase_bodies(
    chunk: pa.RecordBatch, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode ``places`` into the row index, batch-relative start offset and length of each phrase body."""
    encoded_positions, rows = arrays.list_view(chunk["places"])
    starts, lengths = np.divmod(encoded_positions, _POSITION_SCALE)
    return rows, starts + bounds[rows], lengths


def _extract_segments(
    parsing: PrefixFreeParser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield segments of consecutive phrase bodies, with the body lengths and all the text their suffixes span.

    Segment boundaries are content-defined, so copies of a passage produce the same segments at any position.
    """
    for chunk in arrays.pieces(batches):
        data, bounds = arrays.byte_view(chunk["text"])
        rows, starts, body_lengths = _locate_phrase_bodies(chunk, bounds)
        triggers = starts + body_lengths
        hashes = arrays.rabin_karp(data, triggers, parsing.width)
        neighbour_hashes = [
            np.roll(hashes, shift)
            for shift in range(-_SEGMENT_RADIUS, _SEGMENT_RADIUS + 1)
            if shift
        ]
        is_segment_start = (hashes < np.min(neighbour_hashes, axis=0)) | (
            starts != np.roll(triggers, 1)
        )
        rows, starts = rows[is_segment_start], starts[is_segment_start]
        sizes = (
            np.minimum(
                triggers[np.roll(is_segment_start, -1)] + parsing.depth - 1,
                bounds[rows + 1],
            )
            - starts
        )
        yield pa.record_batch(
            {
                **{key: chunk[key].take(rows) for key in DOC_KEY},
                "start": starts - bounds[rows],
                "bodies": arrays.binary_array(
                    body_lengths.astype(np.uint8),
                    np.append(np.flatnonzero(is_segment_start), len(is_segment_start)),
                ),
                "text": arrays.binary_array(
                    data[arrays.concat_ranges(starts, sizes)],
                    arrays.sizes_to_offsets(sizes),
                ),
            }
        )


def _extract_contexts(
    parsing: PrefixFreeParser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand segments into phrase bodies, each with the bytes its suffixes span as its ``context``.

    Periodic text produces many identical contexts, so only the earliest in each batch is emitted.
    """
    for chunk in arrays.pieces(batches):
        data, bounds = arrays.byte_view(chunk["text"])
        body_lengths, offsets = arrays.byte_view(chunk["bodies"])
        segment_rows = arrays.offsets_to_row_indices(offsets)
        body_offsets = arrays.sizes_to_offsets(body_lengths)
        for body_slice in arrays.slices(np.ones_like(segment_rows), _CONTEXTS_PER_SORT):
            rows = segment_rows[body_slice]
            relative_starts = body_offsets[body_slice] - body_offsets[offsets[rows]]
            starts = pa.array(chunk["start"].to_numpy()[rows] + relative_starts)
            positions, contexts = _deduplicate_contexts(
                chunk.select(DOC_KEY).take(rows).append_column("start", starts),
                PhraseContexts.cut(
                    parsing,
                    data,
                    bounds[rows] + relative_starts,
                    body_lengths[body_slice].astype(np.int32),
                    bounds[rows + 1],
                ),
            )
            sizes = contexts.bodies + contexts.tails
            text = arrays.binary_array(
                contexts.matrix[contexts.filled()], arrays.sizes_to_offsets(sizes)
            )
            yield positions.append_column(
                "body", pa.array(contexts.bodies)
            ).append_column("context", text)


def _deduplicate_contexts(
    positions: pa.RecordBatch, contexts: PhraseContexts
) -> tuple[pa.RecordBatch, PhraseContexts]:
    """Sort contexts by corpus position and keep the first occurrence of each."""
    order = np.lexsort(
        [positions[name].to_numpy() for name in reversed(_POSITION_COLUMNS)]
    )
    distinct_indices = order[contexts.take(order).distinct()]
    return positions.take(distinct_indices), contexts.take(distinct_indices)


def _sort_suffixes(
    parsing: PrefixFreeParser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a bitmask (``mask``) per phrase body, marking the offsets where a substring first occurs."""
    for batch in _rebatch_by_group(batches):
        data, bounds = arrays.byte_view(batch["context"])
        contexts = PhraseContexts.cut(
            parsing, data, bounds[:-1], batch["body"].to_numpy(), bounds[1:]
        )
        positions, contexts = _deduplicate_contexts(
            batch.select(_POSITION_COLUMNS), contexts
        )
        rows, offsets, is_run_start = contexts.sorted_suffixes()
        earliest = np.minimum.reduceat(
            rows * _POSITION_SCALE + offsets, np.flatnonzero(is_run_start)
        )
        masks = np.zeros(len(positions), np.int64)
        np.add.at(masks, earliest // _POSITION_SCALE, 1 << earliest % _POSITION_SCALE)
        yield positions.append_column("mask", pa.array(masks)).filter(masks != 0)


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by ``opening`` so that no group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bounds = np.append(
            np.flatnonzero(arrays.run_start_mask(batch["opening"].to_numpy())),
            len(batch),
        )
        chunks = [
            batch[bounds[s.start] : bounds[s.stop]]
            for s in arrays.slices(np.diff(bounds), _CONTEXTS_PER_SORT)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def _sort_oversized_groups(contexts: DataFrame, depth: int) -> DataFrame:
    """Find first occurrences like :func:`_sort_suffixes`, but by aggregation, for groups too large for one task."""
    substrings = contexts.filter(F.length("context") >= depth).select(
        "*",
        F.explode(F.sequence(F.lit(0), F.length("context") - depth)).alias("offset"),
    )
    position = F.struct(*DOC_KEY, F.expr("start + offset AS start"))
    earliest = substrings.groupBy(
        F.expr(f"substring(context, offset + 1, {depth})")
    ).agg(F.min(position).alias("first"))
    return earliest.select("first.*", F.lit(1).cast("long").alias("mask"))


def _remove_duplicate_spans(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.pieces(batches):
        data, bounds = arrays.byte_view(chunk["text"])
        rows, starts, body_lengths = _locate_phrase_bodies(chunk, bounds)
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[
            arrays.concat_ranges(
                starts, np.clip(bounds[rows + 1] - depth + 1 - starts, 0, body_lengths)
            )
        ] = True

        first_suffixes = chunk["firsts"].flatten()
        counts = chunk["firsts"].value_lengths().fill_null(0).to_numpy()
        starts = first_suffixes.field("start").to_numpy() + np.repeat(
            bounds[:-1], counts
        )
        set_bits = np.flatnonzero(
            np.unpackbits(
                first_suffixes.field("mask").to_numpy().view(np.uint8),
                bitorder="little",
            )
        )
        is_duplicate[starts[set_bits // 64] + set_bits % 64] = False

        removed = Intervals.covering(np.flatnonzero(is_duplicate), depth, bounds)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(bounds),
                "n_removed": removed.sizes(),
                "removed": removed.spans(bounds),
                "kept": removed.cut_from(chunk["text"]),
            }
        )
