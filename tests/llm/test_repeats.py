"""Test incremental aggregation of a fingerprint bucket with one record per block, as in a very large corpus."""

import numpy as np
import pyarrow as pa
import pytest

from shelfspark.llm import repeats

N_RECORDS = 2000


@pytest.mark.parametrize("records_per_fold", [10, 500, 10 * N_RECORDS])
def test_buffering_small_batches_limits_sorts_and_preserves_duplicate_positions(
    monkeypatch, records_per_fold
):
    records = np.zeros(N_RECORDS, repeats._RECORD_DTYPE)
    # Each (fingerprint, document) pair is unique within a bucket.
    pairs = np.random.default_rng(0).choice(900 * 40, N_RECORDS, replace=False)
    records["fingerprint"], records["id_key"] = np.divmod(pairs, 40)
    records["place"] = np.arange(N_RECORDS)
    blocks = [
        repeats._blocks(records[n : n + 1], np.zeros(1, np.int64), False)
        for n in range(N_RECORDS)
    ]
    batches = (
        pa.concat_batches(blocks[start : start + 10])
        for start in range(0, N_RECORDS, 10)
    )

    sort_calls = []
    original_compare = repeats._compare
    monkeypatch.setattr(repeats, "_RECORDS_PER_FOLD", records_per_fold)
    monkeypatch.setattr(
        repeats,
        "_compare",
        lambda *args: sort_calls.append(1) or original_compare(*args),
    )
    (result_batch,) = repeats._collect_positions(
        repeats._mark_duplicates(False, 1, batches)
    )

    first_doc_by_fingerprint, expected = {}, {}
    for fingerprint, position, doc_key, _ in sorted(
        records.tolist(), key=lambda record: record[2]
    ):
        if first_doc_by_fingerprint.setdefault(fingerprint, doc_key) < doc_key:
            expected.setdefault(doc_key, []).append(position)
    assert {
        row["id_key"]: row["places"] for row in result_batch.to_pylist()
    } == expected
    assert len(sort_calls) == -(-N_RECORDS // records_per_fold)
