"""Find duplicate fingerprints in a corpus that produces one fingerprint every few bytes.

One Spark row per fingerprint would be several times larger than the text. Occurrences are therefore
encoded as fixed-size records and packed into one binary block per bucket and input chunk. They are
shuffled first by fingerprint and then, if duplicated, by document. The number of buckets scales with
the corpus size, so a task can always sort one bucket in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.arrays import (
    binary_array,
    byte_view,
    list_array,
    pieces,
    run_start_mask,
)
from shelfspark.llm.corpus import DOC_KEY, checkpoint
from shelfspark.operators.sizing import shuffle_partitions

# Maps texts to the row index, position, fingerprint and partition hash of each occurrence, ordered by row.
# The partition hash determines the bucket, so equal content must produce equal hashes.
OccurrenceExtractor = Callable[
    [pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
]

# One bucket's data within a batch: bucket id, records marked as duplicates and remaining candidates.
_BucketChunk = tuple[int, np.ndarray, np.ndarray]

RECORDS_PER_BUCKET = 1_000_000

_RECORDS_PER_FOLD = 250_000
_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("place", "<i8"), ("id_key", "<i8"), ("text_key", "<i8")]
)
_BLOCK_SCHEMA = "bucket long, is_marked boolean, records binary"


def find_duplicate_positions(
    docs: DataFrame,
    occurrences: OccurrenceExtractor,
    *,
    bytes_per_occurrence: int,
    with_earliest: bool,
    passes: int,
    records_per_bucket: int = RECORDS_PER_BUCKET,
) -> DataFrame:
    """Return the document key and sorted positions (``places``) of fingerprints seen in an earlier document.

    Each input chunk forwards only its earliest occurrence of a fingerprint and marks the others
    map-side, so even a passage shared by a third of the corpus does not cause bucket skew.

    Args:
        docs: keyed texts from a materialized table, so every scan and retry sees the same batches.
        bytes_per_occurrence: typical bytes of text per occurrence; used only to size the buckets.
        with_earliest: report every occurrence of a duplicated fingerprint, even within a single document.
        passes: number of scans to split the buckets across; peak shuffle space is divided by this factor.
    """
    spark = docs.sparkSession
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    min_buckets = math.ceil(
        n_bytes / bytes_per_occurrence / records_per_bucket / passes
    )
    buckets_per_pass = max(min_buckets, spark.sparkContext.defaultParallelism)
    n_partitions = min(
        buckets_per_pass,
        max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
    )
    buckets_per_pass = math.ceil(buckets_per_pass / n_partitions) * n_partitions

    def shuffle_by_bucket(blocks: DataFrame) -> DataFrame:
        return blocks.repartitionById(
            n_partitions, (F.col("bucket") % n_partitions).cast("int")
        ).sortWithinPartitions("bucket")

    def run_pass(pass_index: int) -> DataFrame:
        bucket_range = range(
            pass_index * buckets_per_pass, (pass_index + 1) * buckets_per_pass
        )
        blocks = docs.mapInArrow(
            partial(
                _partition_occurrences,
                occurrences,
                with_earliest,
                buckets_per_pass * passes,
                bucket_range,
            ),
            _BLOCK_SCHEMA,
        )
        duplicates = shuffle_by_bucket(blocks).mapInArrow(
            partial(_mark_duplicates, with_earliest, buckets_per_pass), _BLOCK_SCHEMA
        )
        return checkpoint(
            shuffle_by_bucket(duplicates).mapInArrow(
                _collect_positions, "id_key long, text_key long, places array<long>"
            )
        )

    positions = reduce(DataFrame.union, map(run_pass, range(passes)))
    if passes == 1:
        return positions
    return positions.groupBy(DOC_KEY).agg(
        F.sort_array(F.flatten(F.collect_list("places"))).alias("places")
    )


def _partition_occurrences(
    occurrences: OccurrenceExtractor,
    with_earliest: bool,
    n_buckets: int,
    wanted: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in pieces(batches):
        rows, positions, fingerprints, partition_hashes = occurrences(chunk["text"])
        buckets = (partition_hashes % np.uint64(n_buckets)).astype(np.int64)
        selected = np.flatnonzero((buckets >= wanted.start) & (buckets < wanted.stop))
        records = np.empty(len(selected), _RECORD_DTYPE)
        records["fingerprint"], records["place"] = (
            fingerprints[selected],
            positions[selected],
        )
        for key in DOC_KEY:
            records[key] = chunk[key].to_numpy()[rows[selected]]

        is_earliest, is_marked = _compare(records, with_earliest)
        yield _blocks(
            records[is_earliest], buckets[selected[is_earliest]], is_marked=False
        )
        yield _partition_by_document(records[is_marked], len(wanted))


def _partition_by_document(duplicates: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Pack duplicate records into blocks bucketed by document key."""
    duplicates["fingerprint"] = (
        0  # The fingerprint is no longer needed, and zeros compress well.
    )
    return _blocks(
        duplicates,
        (duplicates["id_key"] ^ duplicates["text_key"]) % n_buckets,
        is_marked=True,
    )


def _blocks(
    records: np.ndarray, buckets: np.ndarray, is_marked: bool
) -> pa.RecordBatch:
    """Pack records into one row per bucket, keeping documents contiguous so their keys compress in the shuffle."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bucket_starts = np.flatnonzero(run_start_mask(buckets[order]))
    packed = binary_array(
        records.take(order),
        np.append(bucket_starts, len(order)) * _RECORD_DTYPE.itemsize,
    )
    columns = {
        "bucket": buckets[order[bucket_starts]],
        "is_marked": np.full(len(bucket_starts), is_marked),
        "records": packed,
    }
    return pa.record_batch(columns)


def _mark_duplicates(
    with_earliest: bool, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Mark duplicates in each bucket incrementally, keeping only the earliest record per fingerprint as state."""
    for _, chunks in groupby(_split_by_bucket(batches), key=itemgetter(0)):
        earliest = np.empty(0, _RECORD_DTYPE)
        for duplicates, candidates in _coalesce_chunks(chunks):
            records = np.concatenate([earliest, *candidates])
            is_earliest, is_marked = _compare(records, with_earliest)
            earliest = records[is_earliest]
            yield _partition_by_document(
                np.concatenate([*duplicates, records[is_marked]]), n_buckets
            )


def _coalesce_chunks(
    chunks: Iterator[_BucketChunk],
) -> Iterator[tuple[list[np.ndarray], list[np.ndarray]]]:
    """Coalesce the duplicate and candidate records of one bucket into a few large chunks.

    As the corpus grows, blocks hold fewer records and each bucket spans more batches.
    Processing the batches individually would re-sort the bucket once per batch.
    """
    duplicates, candidates, n_buffered = [], [], 0
    for _, chunk_duplicates, chunk_candidates in chunks:
        duplicates.append(chunk_duplicates)
        candidates.append(chunk_candidates)
        n_buffered += len(chunk_duplicates) + len(chunk_candidates)
        if n_buffered >= _RECORDS_PER_FOLD:
            yield duplicates, candidates
            duplicates, candidates, n_buffered = [], [], 0
    if n_buffered:
        yield duplicates, candidates


def _split_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[_BucketChunk]:
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(buckets)), len(buckets)]
        ):
            blocks = batch[start:end]
            data, offsets = byte_view(blocks["records"])
            sizes = np.diff(offsets) // _RECORD_DTYPE.itemsize
            is_marked = np.repeat(
                blocks["is_marked"].to_numpy(zero_copy_only=False), sizes
            )
            yield buckets[start], data.view(_RECORD_DTYPE)[is_marked], data.view(
                _RECORD_DTYPE
            )[~is_marked]


def _compare(records: np.ndarray, with_earliest: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks for the earliest record per fingerprint and for the duplicates to report."""
    order = np.argsort(records["fingerprint"])
    is_run_start = run_start_mask(records["fingerprint"][order])
    duplicate_indices = order[~(is_run_start & np.roll(is_run_start, -1))]
    columns = [
        records[name][duplicate_indices] for name in ("fingerprint", *DOC_KEY, "place")
    ]
    duplicate_order = np.lexsort(columns[::-1])
    # Duplicate rows of a document produce identical records, which count as one occurrence.
    distinct_indices = duplicate_indices[
        duplicate_order[
            run_start_mask(*[column[duplicate_order] for column in columns])
        ]
    ]
    fingerprints, *keys = (
        records[name][distinct_indices] for name in ("fingerprint", *DOC_KEY)
    )
    is_group_start = run_start_mask(fingerprints)
    is_document_start = run_start_mask(fingerprints, *keys)
    in_first_document = is_group_start[is_document_start][
        np.cumsum(is_document_start) - 1
    ]

    is_earliest = np.ones(len(records), bool)
    is_marked = np.zeros(len(records), bool)
    is_earliest[duplicate_indices] = False
    is_earliest[distinct_indices[is_group_start]] = True
    is_marked[distinct_indices] = (
        ~(is_group_start & np.roll(is_group_start, -1))
        if with_earliest
        else ~in_first_document
    )
    return is_earliest, is_marked


def _collect_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row of sorted positions per document and bucket, deduplicating those from repeated input rows."""
    for _, chunks in groupby(_split_by_bucket(batches), key=itemgetter(0)):
        records = np.empty(0, _RECORD_DTYPE)
        for duplicates, _ in _coalesce_chunks(chunks):
            records = np.concatenate([records, *duplicates])
            records = records.take(
                np.lexsort([records[name] for name in ("place", *DOC_KEY)])
            )
            records = records[
                run_start_mask(*[records[name] for name in ("place", *DOC_KEY)])
            ]
        doc_starts = np.flatnonzero(run_start_mask(*[records[key] for key in DOC_KEY]))
        positions = list_array(
            pa.array(records["place"]), np.append(doc_starts, len(records))
        )
        yield pa.record_batch(
            {key: records[key][doc_starts] for key in DOC_KEY} | {"places": positions}
        )
