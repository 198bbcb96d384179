"""Test benchmark decontamination against a brute-force n-gram lookup."""

import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from shelfspark.llm import queries
from shelfspark.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    assert_rows_equal,
    make_corpus,
    replace_random_words,
    edge_case_records,
    random_text,
    contiguous_intervals,
    sha256,
)


def reference_decontamination(records, items):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, len(words) > 0)):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    for doc_id, text in records:
        words = tokenize(text)
        hits = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hits.update(range(start, start + size))
                    matched_ids.update(item_ids - {None})
        yield doc_id, len(words), len(hits), contiguous_intervals(hits), sorted(
            map(str, matched_ids)
        ), 0 < len(words) <= 20 * len(hits)


def benchmark(spark, items):
    return make_corpus(spark, items).withColumnRenamed("doc_id", "item_id")


QUESTION = random_text(40, 1)
TEMPLATE = random_text(13, 2)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    *[(item_id, f"{TEMPLATE} {random_text(5, item_id)}") for item_id in (9, 10, 11)],
    (3, "Short, but WHOLE"),
    (4, "one"),
    (5, "la " * 20),
    (6, None),
    (7, "?!"),
    (8, random_text(7, 8)),
    (None, random_text(15, 3)),
]


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(), OverlapConfig(shingle_words=2, filter_bits=64)]
)
def test_contamination_matches_brute_force_reference(spark, settings, overlap):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    words = QUESTION.split()
    texts = [
        " ".join(words[start : start + size])
        for start in (0, 5, 27)
        for size in (12, 13, 14)
    ]
    texts += [f"{random_text(247 + extra, 20)} {TEMPLATE}" for extra in (0, 1)]
    texts += [f"{TEMPLATE} {random_text(n, n)}" for n in range(40)]
    texts += [
        QUESTION.replace(" ", "_\n").title(),
        replace_random_words(QUESTION, 2, 1),
        " ".join(reversed(words)),
        "short but",
    ]
    texts += [
        "SHORT-but-whole!",
        "la " * 12,
        "la " * 3000,
        random_text(15, 3),
        f"x {random_text(7, 8)}",
    ]
    texts += [f"{random_text(20_000, 4)} {QUESTION}"]
    records = [
        *enumerate(texts),
        *[(50, QUESTION)] * 2,
        (None, QUESTION),
        *edge_case_records(),
    ]
    assert_rows_equal(
        find_contamination(
            make_corpus(spark, records), benchmark(spark, BENCHMARK_ITEMS), overlap
        ),
        reference_decontamination(records, BENCHMARK_ITEMS),
    )


def test_lower_containment_threshold_tolerates_one_edit_at_any_position(spark):
    words = TEMPLATE.split()
    docs = [
        (n, " ".join([*words[:n], "changed", *words[n + 1 :]])) for n in range(13)
    ] + [(13, replace_random_words(TEMPLATE, 7, 1))]
    result = find_contamination(
        make_corpus(spark, docs),
        benchmark(spark, [(1, TEMPLATE)]),
        OverlapConfig(containment_percent=60),
    )
    assert_rows_equal(
        result.select("doc_id", "n_hit"), [(n, 13 * (n < 13)) for n in range(14)]
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs = make_corpus(
        spark,
        [
            (1, QUESTION),
            (1, random_text(9, 5)),
            (None, QUESTION),
            (None, None),
            (2, f"{random_text(300, 6)} one"),
        ],
    )
    clean_docs = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS))
    assert clean_docs.columns == docs.columns
    assert_rows_equal(clean_docs.select("doc_id"), [(1,), (2,), (None,)])


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_corpus(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert_rows_equal(
        find_contamination(make_corpus(spark, [(1, "a b")]), benchmark(spark, [])),
        [(1, 2, 0, [], [], False)],
    )


def test_benchmark_contamination_on_full_dataset(spark, data_dir, documents):
    items = [
        (row["item_id"], row["text"])
        for row in pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    ]
    expected = [
        (doc_id, n_words, n_hit, len(ids), sha256(",".join(ids)), contaminated)
        for doc_id, n_words, n_hit, _, ids, contaminated in reference_decontamination(
            documents, items
        )
    ]
    assert_rows_equal(queries.benchmark_contamination(spark, data_dir), expected)
