"""Apply a corpus operator to a Parquet table and write the result as a new Parquet table."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfspark.commands import add_common_options, command_session
from shelfspark.llm import (
    bpe,
    language_id,
    secret_scan,
    substring_dedup,
    suffix_dedup,
    token_counts,
)
from shelfspark.llm.corpus import limit_arrow_batches
from shelfspark.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from shelfspark.llm.license_scan import find_licenses
from shelfspark.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from shelfspark.llm.neighbours import IndexConfig, nearest_neighbours
from shelfspark.sources.storage import find_paths

Command = Callable[[DataFrame, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write its result to a new folder named after it, so inputs are never overwritten."""
    args = _build_parser().parse_args(argv)
    with command_session(args) as spark:
        output_path = f"{args.output}/{args.command}"
        if find_paths(spark, output_path):
            raise FileExistsError(f"{output_path} exists already")
        limit_arrow_batches(spark)
        args.run(_read_parquet(spark, args.input), args).write.parquet(output_path)


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    if not find_paths(spark, path):
        raise FileNotFoundError(f"there is no table at {path}")
    return spark.read.parquet(path)


def _run_near_dedup(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    operator = find_near_duplicates if args.report else drop_near_duplicates
    return operator(
        docs,
        SimilarityConfig(args.shingle_words, args.percent, args.bands, args.band_size),
    )


def _run_substring_dedup(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove word n-grams that appear in an earlier document."""
    return substring_dedup.remove_duplicate_passages(
        docs, args.window_words, args.passes
    )


def _run_suffix_dedup(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove long duplicate byte sequences, keeping the first occurrence."""
    return suffix_dedup.remove_duplicate_bytes(docs, args.min_bytes, passes=args.passes)


def _run_decontaminate(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Drop documents contaminated with benchmark text."""
    operator = find_contamination if args.report else drop_contaminated
    config = OverlapConfig(
        window_words=args.window_words, contaminated_percent=args.percent
    )
    return operator(docs, _read_parquet(docs.sparkSession, args.benchmark), config)


def _run_redact_secrets(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace credentials with a placeholder."""
    operator = secret_scan.find_secrets if args.report else secret_scan.redact_secrets
    return operator(docs, max_gap=args.max_gap)


def _run_license_scan(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Detect the licences declared in each document."""
    return find_licenses(docs)


def _run_language_filter(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Drop documents that match none of the labelled languages."""
    model = language_id.train_language_model(
        _read_parquet(docs.sparkSession, args.labelled) if args.labelled else docs
    )
    if args.report:
        return language_id.identify_languages(docs, model)
    return language_id.drop_unidentified(docs, model, args.min_score)


def _run_count_tokens(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Count the tokens in each document."""
    return token_counts.count_tokens(docs, args.tokenizer, args.limit)


def _run_encode(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Encode each document as BPE token ids."""
    return bpe.encode(docs, args.tokenizer)


def _run_decode(encoded: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Decode BPE token ids back into text."""
    return bpe.decode(encoded, args.tokenizer)


def _run_neighbour_search(vectors: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Find the embeddings with the largest inner product for each query."""
    queries = _read_parquet(vectors.sparkSession, args.queries)
    return nearest_neighbours(vectors, queries, args.k, IndexConfig(recall=args.recall))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfspark.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, run: Command, has_report: bool = False, **defaults: float
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        add_common_options(sub)
        if has_report:
            sub.add_argument(
                "--report",
                action="store_true",
                help="write the findings instead of acting on them",
            )
        for option, default in defaults.items():
            sub.add_argument(
                f"--{option.replace('_', '-')}",
                type=type(default),
                default=default,
                help=f"[{default}]",
            )
        sub.set_defaults(run=run)
        return sub

    lsh_options = {
        name: getattr(SimilarityConfig, name)
        for name in ("shingle_words", "percent", "bands", "band_size")
    }
    add_command("near-dedup", _run_near_dedup, has_report=True, **lsh_options)
    add_command(
        "substring-dedup",
        _run_substring_dedup,
        window_words=substring_dedup.WINDOW_WORDS,
        passes=2,
    )
    add_command(
        "suffix-dedup",
        _run_suffix_dedup,
        min_bytes=suffix_dedup.MIN_REPEAT_BYTES,
        passes=1,
    )
    overlap_options = {
        "window_words": OverlapConfig.window_words,
        "percent": OverlapConfig.contaminated_percent,
    }
    decontaminate_parser = add_command(
        "decontaminate", _run_decontaminate, has_report=True, **overlap_options
    )
    decontaminate_parser.add_argument(
        "--benchmark", required=True, help="a table of item_id and text"
    )
    add_command(
        "secrets", _run_redact_secrets, has_report=True, max_gap=secret_scan.MAX_GAP
    )
    add_command("licenses", _run_license_scan)
    languages_parser = add_command(
        "languages",
        _run_language_filter,
        has_report=True,
        min_score=language_id.MIN_SCORE,
    )
    languages_parser.add_argument(
        "--labelled",
        help="a table of lang and text to learn from; by default the input",
    )
    count_parser = add_command(
        "count-tokens", _run_count_tokens, limit=token_counts.TOKEN_LIMIT
    )
    for sub in (
        count_parser,
        add_command("encode", _run_encode),
        add_command("decode", _run_decode),
    ):
        sub.add_argument(
            "--tokenizer",
            required=True,
            help="a tokenizer file on the submitting machine",
        )
    neighbours_parser = add_command(
        "neighbours", _run_neighbour_search, k=20, recall=IndexConfig.recall
    )
    neighbours_parser.add_argument(
        "--queries", required=True, help="a table of vec_id and embedding"
    )
    return parser
