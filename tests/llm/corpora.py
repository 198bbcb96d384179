"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.sources.storage import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id_key text_key row copy node component places findings gaps rest prediction score n_words n_tokens "
    "kept start sequence token_ids decoded group member vector"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\v\f ",
    "one",
    "  two  words ",
    "\x00\x00 nul\x00bytes",
    "ÀÉÎ àéî ΟΔΟΣ İstanbul ﬁ e\u0301 \u0301",
    "no\u00a0break \u2003 em\u3000 wide ▁ mark▁ x",
    "😀 emoji 👩\u200d👩\u200d👧 漢字かな",
    "it's 1,234.5 -- $%& <s> </s> <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
    "line\r\nbreak;\r\n\n\n  indented \n",
]


def make_corpus(
    spark: SparkSession, records: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a partitioned ``(doc_id, text)`` DataFrame with extra columns that collide with internal names."""
    docs = create_small_dataframe(
        spark, records, "doc_id long, text string"
    ).repartition(num_partitions)
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def edge_case_records(first_id: int = 1000) -> list[tuple]:
    """Return records covering edge-case texts, duplicate rows, duplicate IDs and null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        *[(first_id - 1, random_text(40, seed=901))] * 3,
        (first_id - 2, random_text(30, seed=902)),
        (first_id - 2, random_text(35, seed=903)),
        (None, random_text(40, seed=901)),
        (None, random_text(25, seed=904)),
        (None, None),
    ]


def random_text(
    n_words: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> str:
    """Generate a reproducible string of random words that differs by seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words with newly generated ones."""
    rng, words = random.Random(seed), text.split(" ")
    for position, word in zip(
        rng.sample(range(len(words)), n_edits),
        random_text(n_edits, -seed - 10**6).split(),
    ):
        words[position] = f"{word}{seed}"
    return " ".join(words)


def in_corpus_order(records: Iterable[tuple]) -> list[tuple]:
    """Deduplicate records and sort them by ID, nulls last."""
    return sorted(
        dict.fromkeys(records), key=lambda record: (record[0] is None, record[0] or 0)
    )


def write_table(df: DataFrame, data_dir: Path, name: str) -> str:
    """Write a Parquet table under ``data_dir`` and return that directory's path."""
    df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, ignoring order."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    actual_counts = Counter(map(to_hashable, df.collect()))
    expected_counts = Counter(map(to_hashable, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"{unexpected!s:.1500} instead of {missing!s:.1500}"


def contiguous_intervals(indices: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive integers into maximal half-open ``[start, end)`` intervals."""
    indices = set(indices)
    starts = [n for n in indices if n - 1 not in indices]
    ends = [n + 1 for n in indices if n + 1 not in indices]
    return list(zip(sorted(starts), sorted(ends)))


def sha256(value: str | bytes) -> str:
    """Return the SHA-256 digest as lowercase hex."""
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()
