"""End-to-end tests for the CLI commands. The texts and the credential are synthetic."""

import pytest
from pyspark.sql import functions as F

from shelfspark.llm.cli import main
from shelfspark.llm.pretokens import tokenizer_path
from tests.llm.corpora import assert_rows_equal, make_corpus, write_table

TEXTS = [
    "a b c d e f g h",
    "a b c d e f g x",
    "token=madeup123",
    "Released under the MIT License.",
]

# Command line -> (output column, expected value per text). None means the row is dropped.
CASES = {
    "near-dedup --percent 60": ("doc_id", [0, None, 2, 3]),
    "substring-dedup --window-words 7": ("text", [TEXTS[0], "x", *TEXTS[2:]]),
    "suffix-dedup": ("n_removed", [0, 0, 0, 0]),
    "decontaminate --report --benchmark {table}": ("n_hit", [8, 8, 2, 5]),
    "secrets": ("text", [*TEXTS[:2], "[REDACTED]", TEXTS[3]]),
    "licenses": ("category", ["none", "none", "none", "permissive"]),
    "languages --report --labelled {table}": ("lang_pred", ["xx"] * 4),
    "count-tokens --limit 7 --tokenizer {tokenizer}": (
        "over_limit",
        [True, True, False, False],
    ),
    "neighbours --k 1 --queries {table}": ("vec_id", [3, 3, 3, 2]),
}


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Write one table that serves as the documents, benchmark and embeddings input, and return its path."""
    columns = {
        "lang": "'xx'",
        "item_id": "doc_id",
        "vec_id": "doc_id",
        "embedding": "array(doc_id + 1D, 1D)",
    }
    df = make_corpus(spark, enumerate(TEXTS)).withColumns(
        {name: F.expr(expr) for name, expr in columns.items()}
    )
    return write_table(df, tmp_path_factory.mktemp("input"), "rows") + "/rows.parquet"


def run(spark, command, input_path, output_dir):
    args = [
        arg.format(table=input_path, tokenizer=tokenizer_path("byte_bpe_50k.json"))
        for arg in command.split()
    ]
    main([*args, "--input", input_path, "--output", str(output_dir)])
    return spark.read.parquet(str(output_dir / args[0]))


@pytest.mark.parametrize("line", CASES)
def test_writes_output_to_command_subdirectory(spark, table, tmp_path, line):
    column, values = CASES[line]
    result = run(spark, line, table, tmp_path)
    assert_rows_equal(
        result.select(result.columns[0], column),
        [row for row in enumerate(values) if row[1] is not None],
    )


def test_encode_decode_round_trip(spark, table, tmp_path):
    run(spark, "encode --tokenizer {tokenizer}", table, tmp_path)
    assert_rows_equal(
        run(
            spark, "decode --tokenizer {tokenizer}", str(tmp_path / "encode"), tmp_path
        ),
        enumerate(TEXTS),
    )


def test_exits_on_existing_output_or_missing_input(spark, table, tmp_path):
    result = run(spark, "count-tokens --tokenizer {tokenizer}", table, tmp_path)
    with pytest.raises(SystemExit, match="exists already"):
        run(spark, "count-tokens --tokenizer {tokenizer}", table, tmp_path)
    with pytest.raises(SystemExit, match="no table at"):
        run(spark, "licenses", str(tmp_path / "absent"), tmp_path)
    assert result.count() == len(TEXTS)
