"""Language identification by cross-parsing entropy.

Each language is modelled as a suffix automaton built from labelled text. A text that parses into ``c``
longest matches against a sample of ``m`` bytes takes about ``c * log(m)`` bits to encode in that
language. The prediction is the language with the lowest encoding cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.arrays import SLICE_BYTES, slices
from shelfspark.llm.corpus import text_or_empty, select_texts
from shelfspark.llm.cross_parsing import (
    Lanes,
    count_phrases,
    normalise,
    suffix_automaton,
)
from shelfspark.sources.storage import create_small_dataframe

UNDETERMINED = "und"

SAMPLE_TEXTS = 256
EXCERPT_CHARS = 256
MAX_LANGUAGES = 200

# Below this score, the average match is shorter than two bytes, which is typical of random letters.
MIN_SCORE = 0.5

_LETTER_PATTERN = r"\p{L}"
_OVERSAMPLING = 4
_PREDICTION_SCHEMA = "lang_pred string, score double, margin double"


@dataclass(frozen=True)
class LanguageModel:
    """Trained model with a suffix automaton and sample size in bytes for each language, in alphabetical order."""

    languages: list[str]
    automata: list[np.ndarray]
    sample_sizes: list[int]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Compute the prediction columns of :func:`identify_languages` for an in-memory array of texts."""
        lang_indices = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        margin = np.zeros(len(texts))
        row_indices = np.flatnonzero(
            pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
        )
        if self.languages and len(row_indices):
            lanes = Lanes.of(texts.take(row_indices))
            phrase_counts = np.array(
                [count_phrases(automaton, lanes) for automaton in self.automata]
            )
            bit_costs = (
                phrase_counts * np.log2(np.array(self.sample_sizes) + 256)[:, None]
            )
            lang_indices[row_indices] = bit_costs.argmin(axis=0)
            score[row_indices] = (
                1
                - phrase_counts[lang_indices[row_indices], np.arange(len(row_indices))]
                / lanes.sizes
            )
            bit_costs.sort(axis=0)
            margin[row_indices] = (
                1 - bit_costs[0] / bit_costs[1] if len(bit_costs) > 1 else 1
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays(
            [labels, score, margin], ["lang_pred", "score", "margin"]
        )

    def prediction(self) -> Column:
        """Return a column expression that applies :meth:`predict` to ``text`` as an Arrow UDF."""

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for row_slice in slices(
                    pc.binary_length(batch).to_numpy(), 4 * SLICE_BYTES
                ):
                    yield self.predict(batch[row_slice])

        return F.arrow_udf(predict_batches, _PREDICTION_SCHEMA)(
            F.make_valid_utf8(text_or_empty())
        )


def train_language_model(
    labelled_docs: DataFrame,
    sample_texts: int = SAMPLE_TEXTS,
    excerpt_chars: int = EXCERPT_CHARS,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Build an automaton for each value of ``lang`` from a bounded sample of ``text``.

    Each language uses at most ``sample_texts`` distinct excerpts of up to ``excerpt_chars`` characters.
    Sampling is hash-based, so it is independent of partitioning. These limits and ``max_languages`` bound
    the size of the model, which is sent to every task. Rows with a null ``lang`` or no letters are ignored.

    Raises:
        ValueError: if there are more than ``max_languages`` languages.
    """
    docs = labelled_docs.select(
        F.col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    )
    valid = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    ).withColumn("draw", F.xxhash64("text"))
    counts = (
        valid.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")

    with_counts = valid.join(
        F.broadcast(
            create_small_dataframe(
                labelled_docs.sparkSession, counts, "lang string, n_texts long"
            )
        ),
        "lang",
    )
    candidates = with_counts.filter(
        F.pmod("draw", F.greatest("n_texts", F.lit(1))) < _OVERSAMPLING * sample_texts
    )
    cleaned_text = F.trim(
        F.regexp_replace(F.make_valid_utf8("text"), r"[\x00-\x7F&&[^A-Za-z]]+", " ")
    )
    start = (
        F.pmod(
            F.xxhash64("draw"),
            F.greatest(F.length("letters") - excerpt_chars + 1, F.lit(1)),
        ).cast("int")
        + 1
    )
    excerpt = F.substring("letters", start, excerpt_chars).alias("text")
    excerpts = candidates.withColumn("letters", cleaned_text).select("lang", excerpt)
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    )
    sample = (
        excerpts.distinct()
        .withColumn("place", rank)
        .filter(F.col("place") <= sample_texts)
    )

    model_rows = sorted(
        sample.groupBy("lang")
        .applyInArrow(
            _build_language_automaton, "lang string, size long, automaton binary"
        )
        .collect()
    )
    automata = [
        np.frombuffer(row.automaton, np.int32).reshape(-1, 3) for row in model_rows
    ]
    return LanguageModel(
        [row.lang for row in model_rows], automata, [row.size for row in model_rows]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each document independently, using its full text.

    Texts that are null or have no letters get ``und`` with a zero score and margin, as do all texts if
    the model has no languages. Ties are broken alphabetically. Ids may be null or duplicated, and other
    columns are ignored. Empty input produces an empty result.

    Returns:
        One row per input row, with ``doc_id``, ``lang_pred`` and two metrics from 0 to 1. ``score`` measures
        fit as the fraction of bytes that extend a match. ``margin`` is the fraction of bits saved compared
        with the second-best language.
    """
    return (
        select_texts(docs)
        .select("doc_id", model.prediction().alias("prediction"))
        .select("doc_id", "prediction.*")
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Drop rows for which :func:`identify_languages` returns ``und`` or a score below ``min_score``.

    All columns are preserved. If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(_LETTER_PATTERN))
    predictions = docs.select(
        F.struct("*").alias("row"), model.prediction().alias("prediction")
    )
    is_identified = (F.col("prediction.lang_pred") != UNDETERMINED) & (
        F.col("prediction.score") >= min_score
    )
    return predictions.filter(is_identified).select("row.*")


def _build_language_automaton(sample: pa.Table) -> pa.Table:
    data, _ = normalise(
        pa.array([" ".join(sample.sort_by("place")["text"].to_pylist())])
    )
    automaton = suffix_automaton(data.tobytes())
    return pa.table(
        {
            "lang": sample["lang"][:1],
            "size": [len(data)],
            "automaton": [automaton.tobytes()],
        }
    )
