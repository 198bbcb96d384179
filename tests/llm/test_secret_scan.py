"""Test secret scanning against a Python regex reference. All credentials are dummy test values."""

import random
import re

from shelfspark.llm import queries
from shelfspark.llm.secret_scan import find_secrets, redact_secrets
from tests.helpers import physical_plan
from tests.llm.corpora import (
    assert_rows_equal,
    make_corpus,
    edge_case_records,
    random_text,
    sha256,
    write_table,
)

ACCESS_ID = "AKIA" + "MADEUP00" * 2
RANDOM_KEY = "MadeUp4Tests/" * 3 + "x"
DIGITS = "0123456789abcdef" * 2

HIGH_CONFIDENCE_RULES = (
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


def high_confidence_findings(records):
    for doc_id, text in records:
        findings = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(
                HIGH_CONFIDENCE_RULES
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        counts = [
            sum(rule_index == i for _, rule_index, _ in findings)
            for i in range(len(HIGH_CONFIDENCE_RULES))
        ]
        yield doc_id, *counts, sha256(",".join(span for *_, span in findings))


def test_high_confidence_findings_in_random_long_and_edge_case_texts(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["token", "PassWord", "api_key", "ſecret", "=", ":", " ", "'", '"']
    fragments += ["abc", "AKIA", "ABCD1234", DIGITS[:12], "😀é", "\n"]
    texts = ["".join(rng.choices(fragments, k=120)) for _ in range(300)]
    texts += [
        "secret:token: abcdefgh",
        DIGITS[:23],
        DIGITS[:24],
        ACCESS_ID[:-1],
        "token==abcde",
        "f" * 200_000,
    ]
    texts += [f"é token={DIGITS} " * 5000, f"{random_text(50_000, 1)} {ACCESS_ID}"]
    records = [
        *enumerate(texts),
        *[(1, f"token={DIGITS}")] * 2,
        (None, ACCESS_ID),
        *edge_case_records(),
    ]
    findings_df = queries.secret_findings(
        spark, write_table(make_corpus(spark, records), tmp_path, "documents")
    )
    assert_rows_equal(findings_df.drop("spans"), high_confidence_findings(records))
    assert not re.search("Python|Arrow|Pandas", physical_plan(findings_df))


def test_low_confidence_matches_require_nearby_complementary_match(spark):
    cases = {
        RANDOM_KEY: [],
        "user=alice host=db.example.test": [],
        f"see https://example.test/{RANDOM_KEY}": [],
        f"{ACCESS_ID}\n{RANDOM_KEY}": [ACCESS_ID, RANDOM_KEY],
        f"{RANDOM_KEY}{' ' * 200}{ACCESS_ID}": [RANDOM_KEY, ACCESS_ID],
        f"{RANDOM_KEY}{' ' * 201}{ACCESS_ID}": [ACCESS_ID],
        f"{ACCESS_ID}\n \n{RANDOM_KEY}": [ACCESS_ID],
        "[one]\nuser=alice\n[two]\npwd=x1\n": [],
        "😀 Server=db;User=alice;Pwd=x1": ["Server=db", "User=alice", "Pwd=x1"],
        "login: bob password: madeup123": ["login: bob", "password: madeup123"],
        "token=madeup123 at api.example.test:8443": [
            "token=madeup123",
            "api.example.test:8443",
        ],
        "postgres://app:x1@db.example.test:5432/main": [
            "app",
            "x1",
            "db.example.test:5432",
        ],
        "AccountName=acme;AccountKey=made+up==;Suffix=test": [
            "AccountName=acme",
            "AccountKey=made+up==",
        ],
        "secret_key = made-up": [],
        "machine db\n  login bob\n  password x1\n": [
            "machine db\n  login bob",
            "password x1",
        ],
        "the login page asks for a password twice": [],
        "curl -u bob:x1 --silent": ["-u bob", "x1"],
        "sync --username bob --password x1": ["--username bob", "--password x1"],
        "sort -u names.txt": [],
        "docker run -u 1000:1000 image": [],
    }
    texts = list(cases)
    findings = find_secrets(make_corpus(spark, enumerate(texts))).collect()
    assert {
        texts[i]: [texts[i][span.start : span.end] for span in spans]
        for i, spans in findings
    } == cases


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = [
        (
            1,
            f'é😀 token = "{DIGITS}" and {ACCESS_ID}',
            'é😀 [REDACTED]" and [REDACTED]',
        ),
        (1, f"{DIGITS}{ACCESS_ID} user=bob ü", "[REDACTED] [REDACTED] ü"),
        (None, f"{DIGITS} é " * 3000, "[REDACTED] é " * 3000),
        *[(2, DIGITS, "[REDACTED]")] * 2,
        *[(doc_id, text, text) for doc_id, text in edge_case_records()],
    ]
    docs = make_corpus(spark, [case[:2] for case in cases])
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [(doc_id, text) for doc_id, _, text in cases],
    )


def test_empty_input_returns_no_findings(spark):
    assert (
        find_secrets(make_corpus(spark, [])).count()
        == redact_secrets(make_corpus(spark, [])).count()
        == 0
    )


def test_full_dataset_matches_reference(spark, data_dir, documents):
    assert_rows_equal(
        queries.secret_findings(spark, data_dir).drop("spans"),
        high_confidence_findings(documents),
    )
