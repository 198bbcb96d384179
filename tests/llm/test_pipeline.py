"""Test the document-to-token pipeline on synthetic data. The credential is a dummy test value."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfspark.llm.corpus import checkpoint
from tests.llm.corpora import (
    make_corpus,
    replace_random_words,
    random_text,
    write_table,
)


def text(n_words, seed):
    return random_text(n_words, seed, "aeiklnst")


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = make_corpus(
        spark, [(1, text(30, 50)), (None, None)]
    ).withColumnRenamed("doc_id", "item_id")
    return write_table(benchmark_df, tmp_path, "benchmark")


def make_documents_df(spark, records):
    columns = {
        "lang": F.expr("if(doc_id IN (4, 43), NULL, 'xx')"),
        "source": F.lit(None).cast("string"),
    }
    return make_corpus(spark, records).withColumns(
        columns | {"n_chars": F.length("text").cast("long")}
    )


def test_each_stage_processes_previous_stage_output(spark, folder):
    clean = [(doc_id, text(150, doc_id)) for doc_id in range(1, 30)] + [
        (30, text(50_000, 30)),
        (None, text(90, 31)),
    ]
    low_quality = [(40, None), (41, ""), (42, "123 456"), (43, "漢字" * 50)]
    duplicates = [
        clean[0],
        (50, clean[1][1]),
        (51, replace_random_words(clean[2][1], 2, 1)),
    ]
    contaminated = (60, f"{text(100, 60)} {text(30, 50)}")
    with_secret = (70, f"{text(100, 70)} password=madeup123")
    docs = make_documents_df(
        spark, [*clean, *low_quality, *duplicates, contaminated, with_secret]
    )

    input_dtypes, ids_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        if name == "bpe_encoding":
            redacted = docs.filter("doc_id = 70").first()
            assert (redacted.text, redacted.n_chars) == (
                f"{text(100, 70)} [REDACTED]",
                len(text(100, 70)) + 11,
            )
        docs = checkpoint(stage(spark, docs, folder))
        ids_by_stage.append(
            sorted((row.doc_id or 0) for row in docs.select("doc_id").collect())
        )

    clean_ids = list(range(31))
    assert ids_by_stage == [
        sorted([*clean_ids, 1, 50, 51, 60, 70]),
        [*clean_ids, 60, 70],
        *[[*clean_ids, 70]] * 3,
    ]
    assert docs.filter("n_tokens = 0 OR decoded LIKE '%madeup%'").isEmpty()


def test_empty_input_returns_no_tokens(spark, folder, tmp_path):
    write_table(make_documents_df(spark, []), tmp_path, "documents")
    result = corpus_pipeline.run(spark, folder)
    assert (
        result.columns == ["doc_id", "token_ids", "decoded", "n_tokens"]
        and result.isEmpty()
    )


def test_failed_run_resumes_from_first_incomplete_stage(
    spark, folder, tmp_path, monkeypatch
):
    records = [(doc_id, text(150, doc_id)) for doc_id in (1, 2, 3)] + [
        (5, "123"),
        (6, text(150, 1)),
        (7, text(30, 50)),
    ]
    write_table(make_documents_df(spark, records), tmp_path, "documents")
    output_dir = str(tmp_path / "out")

    def fail_while_writing(spark, docs, sf_dir):
        return docs.withColumn(
            "text", F.expr("if(doc_id = 3, raise_error('stopped'), text)")
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [*corpus_pipeline.STAGES[:2], ("decontamination", fail_while_writing)],
        )
        corpus_pipeline.main(["--input", folder, "--output", output_dir])

    summary = corpus_pipeline.run_with_checkpoints(spark, folder, output_dir).collect()
    assert [row[1:4] for row in summary] == [
        (6, 5, True),
        (5, 4, True),
        (4, 3, False),
        (3, 3, False),
        (3, 3, False),
    ]
    assert sorted(
        row.doc_id for row in spark.read.parquet(summary[-1].path).collect()
    ) == [1, 2, 3]
    rerun_summary = corpus_pipeline.run_with_checkpoints(
        spark, folder, output_dir
    ).collect()
    assert [(row.reused, row.path) for row in rerun_summary] == [
        (True, row.path) for row in summary
    ]
