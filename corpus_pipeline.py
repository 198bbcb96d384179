"""Pipeline that cleans raw documents and tokenizes them for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. All stages except the last preserve their input columns. See
:mod:`shelfspark.llm` for how nulls, duplicate rows and empty tables are handled.

Run with ``python corpus_pipeline.py --input data --output out``. Rerun the same command to resume.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfspark.commands import add_common_options, command_session
from shelfspark.llm import bpe
from shelfspark.llm.corpus import limit_arrow_batches, build_and_checkpoint
from shelfspark.llm.decontamination import drop_contaminated
from shelfspark.llm.language_id import drop_unidentified, train_language_model
from shelfspark.llm.near_dedup import drop_near_duplicates
from shelfspark.llm.pretokens import tokenizer_path
from shelfspark.llm.queries import ENCODING_TOKENIZER, read_table
from shelfspark.llm.secret_scan import redact_secrets
from shelfspark.sources.storage import (
    find_paths,
    is_write_complete,
    scratch_scope,
    create_small_dataframe,
    store,
)

log = logging.getLogger("shelfspark.llm.pipeline")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language learned from the labelled rows.

    Rows with a null ``lang`` are classified like any other row. Existing labels are not modified.
    """
    limit_arrow_batches(spark)
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row for the first document in each cluster of exact and near duplicates."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words come from the ``benchmark`` table."""
    limit_arrow_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and rows without credentials are unchanged."""
    return redact_secrets(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and the ``decoded`` model input text."""
    limit_arrow_batches(spark)
    return bpe.encode(docs, tokenizer_path(ENCODING_TOKENIZER), with_decoded=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", drop_benchmark_text),
    ("secret_scan", redact_credentials),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back by the next stage.
    Only the final checkpoint is retained.
    """

    def apply_stages(docs: DataFrame) -> DataFrame:
        for _, stage in STAGES[:-1]:
            docs = build_and_checkpoint(
                docs, lambda df, stage=stage: stage(spark, df, sf_dir)
            )
        return STAGES[-1][1](spark, docs, sf_dir)

    return build_and_checkpoint(read_table(spark, sf_dir, "documents"), apply_stages)


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run the pipeline like :func:`run`, retaining each stage's table in ``output`` under ``<stage>/<attempt>``.

    An interrupted run resumes with a new attempt at its first incomplete stage; nothing is ever
    overwritten. Completed stages are reused without validation, so new input requires a new ``output``.

    Returns:
        One row per ``stage`` with its ``rows_in``, ``rows_out``, ``reused`` flag and ``path``.
    """
    docs = read_table(spark, sf_dir, "documents")
    rows_in, reused, summary = docs.count(), True, []
    for name, stage in STAGES:
        attempt = _get_latest_attempt(spark, f"{output}/{name}")
        reused = reused and is_write_complete(spark, f"{output}/{name}/{attempt}")
        path = f"{output}/{name}/{attempt if reused else attempt + 1}"
        with scratch_scope(spark):
            docs = (
                spark.read.parquet(path)
                if reused
                else store(stage(spark, docs, sf_dir), path)
            )
        rows_out = docs.count()
        log.info(
            "%s kept %d of %d documents%s",
            name,
            rows_out,
            rows_in,
            " in an earlier run" if reused else "",
        )
        summary.append((name, rows_in, rows_out, reused, path))
        rows_in = rows_out
    return create_small_dataframe(
        spark,
        summary,
        "stage string, rows_in long, rows_out long, reused boolean, path string",
    )


def _get_latest_attempt(spark: SparkSession, folder: str) -> int:
    names = [path.rpartition("/")[2] for path in find_paths(spark, f"{folder}/*")]
    return max((int(name) for name in names if name.isdecimal()), default=0)


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline on a directory containing the documents and benchmark tables."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    add_common_options(parser)
    args = parser.parse_args(argv)
    with command_session(args) as spark:
        run_with_checkpoints(spark, args.input, args.output).show(truncate=False)


if __name__ == "__main__":
    main()
