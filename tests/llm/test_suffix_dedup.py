"""Test prefix-free parsing against naive suffix sorting, and byte-level deduplication against brute force."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from shelfspark.llm import queries
from shelfspark.llm.prefix_free import PhraseContexts, PrefixFreeParser
from shelfspark.llm.suffix_dedup import remove_duplicate_bytes
from tests.llm.corpora import (
    assert_rows_equal,
    make_corpus,
    replace_random_words,
    in_corpus_order,
    edge_case_records,
    random_text,
    contiguous_intervals,
    sha256,
)

BLOCKS = st.sampled_from([b"\0", b"a", b"ab", b"\0" * 9, b"abcabcab", b"\xff"])


def reference_suffix_dedup(records, length=100):
    seen, results = set(), {}
    for doc_id, text in in_corpus_order(records):
        data = (text or "").encode()
        is_duplicate = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                is_duplicate[start : start + length] = True
            seen.add(data[start : start + length])
        deduplicated = np.frombuffer(data, np.uint8)[~is_duplicate].tobytes()
        results[doc_id, text] = (
            doc_id,
            len(data),
            is_duplicate.sum(),
            contiguous_intervals(np.flatnonzero(is_duplicate).tolist()),
            deduplicated,
        )
    return [results[record] for record in records]


@pytest.fixture(scope="module")
def repetitive():
    """Repeats around the length threshold, character runs, periodic texts, null bytes, long texts and edge cases."""
    rng = random.Random(0)
    ascii_text = random_text(200, 1, "abcdefghij")
    long_text = random_text(20_000, 2)
    texts = [
        ascii_text,
        long_text,
        replace_random_words(long_text, 600, 1),
        "a" * 3000,
        "a" * 100,
        "a" * 99,
        "ab" * 200,
        "\0" * 150,
        "é" * 101,
    ]
    texts += [f"{n}<{ascii_text[n : 2 * n]}>{n}" for n in range(90, 112)]
    texts += [
        ascii_text[n : n + size] for n in range(0, 70, 7) for size in (99, 100, 101)
    ]
    texts += [
        f"{random_text(seed % 9, 10 + seed)}{random_text(25, 3)}{random_text(seed % 5, 300 + seed)}"
        for seed in range(80)
    ]
    texts += [
        "".join(rng.choices(["\0" * 30, "xy" * 17, "z" * 41, "😀"], k=25))
        for _ in range(20)
    ]
    rng.shuffle(texts)
    return [*enumerate(texts, -20), *edge_case_records()]


@examples(max_examples=150, deadline=None)
@given(st.lists(BLOCKS, min_size=30), st.integers(10, 30))
def test_prefix_free_suffix_order_matches_naive_sort(blocks, depth):
    text = b"".join(blocks)
    parser = PrefixFreeParser(depth)
    data = np.frombuffer(text, np.uint8)
    triggers, _ = parser.triggers(data, np.array([0, len(text)]))
    starts = np.append(0, triggers[:-1])
    assert (triggers - starts).max() <= parser.max_body

    contexts = PhraseContexts.cut(
        parser, data, starts, triggers - starts, np.full(len(starts), len(text))
    )
    rows, offsets, differs_from_previous = contexts.sorted_suffixes()
    substrings = [text[start : start + depth] for start in starts[rows] + offsets]
    assert substrings == sorted(
        text[start : start + depth] for start in range(len(text) - depth + 1)
    )
    assert differs_from_previous.tolist() == [
        a != b for a, b in zip(substrings, [None, *substrings])
    ]


@pytest.mark.parametrize(
    ("length", "options"), [(100, {}), (100, {"max_group": 3, "passes": 2}), (23, {})]
)
def test_byte_dedup_matches_reference(spark, settings, repetitive, length, options):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    assert_rows_equal(
        remove_duplicate_bytes(make_corpus(spark, repetitive), length, **options),
        reference_suffix_dedup(repetitive, length),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_bytes(make_corpus(spark, [])).count() == 0


def test_full_dataset_matches_reference(spark, data_dir, documents):
    expected = [
        (*counts, len(spans), sha256(deduplicated))
        for *counts, spans, deduplicated in reference_suffix_dedup(documents)
    ]
    assert_rows_equal(queries.repeated_bytes(spark, data_dir), expected)
