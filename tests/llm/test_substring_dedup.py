"""Test word n-gram deduplication against a brute-force reference."""

import random

from shelfspark.llm import queries
from shelfspark.llm.substring_dedup import remove_duplicate_passages
from tests.llm.corpora import (
    assert_rows_equal,
    make_corpus,
    replace_random_words,
    in_corpus_order,
    edge_case_records,
    random_text,
    sha256,
    write_table,
)


def reference_substring_dedup(records, window=13):
    seen, results = set(), {}
    for doc_id, text in in_corpus_order(records):
        words = (text or "").encode().split()
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for j in range(window)
        }
        seen.update(ngrams)
        deduplicated = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_positions),
            sha256(deduplicated),
        )
    return [results[record] for record in records]


def test_handles_frequent_passages_long_texts_and_edge_cases(spark, settings, tmp_path):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    passage = random_text(55, 1)
    long_text = random_text(400_000, 2)
    texts = [
        f"{random_text(seed % 20, 10 + seed)}\n{passage}\t{random_text(seed % 7, 200 + seed)}"
        for seed in range(90)
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 5000, 1),
        "a " * 5000,
        "a " * 13,
        "a " * 12,
        f"{random_text(20, 3)} " * 3,
        passage.upper(),
    ]
    texts += [" ".join(random.Random(seed).choices("xy", k=300)) for seed in range(30)]
    random.Random(0).shuffle(texts)
    records = [*enumerate(texts, -20), *edge_case_records()]
    input_dir = write_table(make_corpus(spark, records), tmp_path, "documents")
    assert_rows_equal(
        queries.repeated_passages(spark, input_dir), reference_substring_dedup(records)
    )


def test_removes_maximal_intervals_and_preserves_surrounding_whitespace(spark):
    docs = make_corpus(
        spark,
        [(1, "a b c d a b c"), (2, " x\n\na b  c d\ty\na b c b c d "), (3, "b c d")],
    )
    expected = [
        (1, 7, 0, [], "a b c d a b c"),
        (2, 12, 10, [(1, 5), (6, 12)], " x\n\ny\n"),
        (3, 3, 3, [(0, 3)], ""),
    ]
    assert_rows_equal(remove_duplicate_passages(docs, window=3, passes=1), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(make_corpus(spark, [])).count() == 0


def test_full_dataset_matches_reference(spark, data_dir, documents):
    assert_rows_equal(
        queries.repeated_passages(spark, data_dir), reference_substring_dedup(documents)
    )
