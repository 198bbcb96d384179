"""Predefined reports, each taking ``(spark, data_dir)``, over ``documents``, ``benchmark`` and ``embeddings``.

Each report applies one operator to a whole table. Long outputs are replaced with SHA-256 digests, so
results are cheap to store and compare across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import bpe
from shelfspark.llm.decontamination import find_contamination
from shelfspark.llm.language_id import identify_languages, train_language_model
from shelfspark.llm.license_scan import find_licenses
from shelfspark.llm.near_dedup import find_near_duplicates
from shelfspark.llm.neighbours import nearest_neighbours
from shelfspark.llm.pretokens import tokenizer_path
from shelfspark.llm.secret_scan import CREDENTIAL_PATTERNS, find_secrets
from shelfspark.llm.substring_dedup import remove_duplicate_passages
from shelfspark.llm.suffix_dedup import remove_duplicate_bytes
from shelfspark.llm.token_counts import count_tokens

COUNTING_TOKENIZER = "piece_bpe_32k.model"
ENCODING_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the cluster's representative."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential matches as ``kind:start:end``, with counts and a digest of strong matches."""

    def format_spans(findings: Column | str) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("findings", lambda finding: finding.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            count_findings(pattern.kind)
            for pattern in CREDENTIAL_PATTERNS
            if pattern.is_strong
        ],
        _sha256(
            format_spans(F.filter("findings", lambda finding: finding.is_strong))
        ).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, their most restrictive category and the supporting sentences."""
    list_columns = [
        F.array_join(name, ",").alias(name)
        for name in ("licenses", "sentences", "unmatched")
    ]
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "category", *list_columns
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and SentencePiece token counts, and whether it exceeds a 4,096-token context."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% of documents marked ``held_out``.

    Rows with a null id are in neither split: their ``held_out`` is null and they are excluded from training.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a count and digest of the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest for each document after removing previously seen 100-byte substrings."""
    return remove_duplicate_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for each embedding whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and their decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(
        docs, tokenizer_path(ENCODING_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest for each document after removing 13-word windows seen in an earlier document."""
    normalised_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]", " ")
    )
    deduplicated = remove_duplicate_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalised_text).alias("kept_sha256")
    )


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)
