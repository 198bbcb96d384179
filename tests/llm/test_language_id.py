"""Test cross parsing against naive substring search, and language identification against held-out labels."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from shelfspark.llm import queries
from shelfspark.llm.cross_parsing import Lanes, count_phrases, suffix_automaton
from shelfspark.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from shelfspark.sources.storage import create_small_dataframe
from tests.llm.corpora import assert_rows_equal, make_corpus, random_text

# Two synthetic languages, distinguished by their alphabets.
LETTERS = {"high": "aeiklt", "low": "aouмнт"}


def labelled(spark, records):
    return create_small_dataframe(spark, records, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    records = [
        (lang, random_text(60, seed, alphabet))
        for lang, alphabet in LETTERS.items()
        for seed in range(40)
    ]
    return train_language_model(
        labelled(spark, [*records, (None, "zzz"), ("mute", None), ("mute", "123")])
    )


@examples(max_examples=200, deadline=None)
@given(st.text("abc ", min_size=1), st.lists(st.text("abcd", max_size=250), max_size=5))
def test_phrase_counts_match_greedy_reference(sample, texts):
    def count_greedy_phrases(text):
        n_phrases, phrase = 0, None
        for char in text:
            if phrase is None or phrase + char not in sample:
                n_phrases, phrase = n_phrases + 1, ""
            phrase += char
        return n_phrases

    counts = count_phrases(
        suffix_automaton(sample.encode()), Lanes.of(pa.array(texts, pa.string()))
    )
    assert counts.tolist() == [count_greedy_phrases(text) for text in texts]


def test_classifies_on_full_text_and_returns_und_without_letters(spark, model):
    high_text, low_text = (
        random_text(30, 99, alphabet) for alphabet in LETTERS.values()
    )
    cases = [
        (1, high_text, "high"),
        (1, low_text.upper(), "low"),
        *[(None, high_text, "high")] * 2,
        (2, f"{high_text} " * 2000 + f"{low_text} " * 9000, "low"),
        *[(3, text, "und") for text in (None, "", " \n", "12 + 3 = 15 😀")],
    ]
    predictions = identify_languages(
        make_corpus(spark, [case[:2] for case in cases]), model
    )
    assert model.languages == ["high", "low"]
    assert_rows_equal(
        predictions.selectExpr(
            "doc_id", "lang_pred", "score BETWEEN 0.5 AND 1", "score = 0"
        ),
        [(doc_id, lang, lang != "und", lang == "und") for doc_id, _, lang in cases],
    )


def test_drops_documents_with_unidentified_language(spark, model):
    docs = make_corpus(
        spark,
        [
            (1, random_text(30, 98, LETTERS["low"])),
            (2, random_text(30, 1, "qwxyzß")),
            (3, "漢字かな"),
            (4, None),
        ],
    )
    identified_docs = drop_unidentified(docs, model)
    assert identified_docs.columns == docs.columns
    assert_rows_equal(identified_docs.select("doc_id"), [(1,)])


def test_breaks_ties_alphabetically(spark):
    tied_model = train_language_model(
        labelled(spark, [("b", "same text"), ("a", "same text")])
    )
    assert_rows_equal(
        identify_languages(make_corpus(spark, [(1, "text")]), tied_model).select(
            "lang_pred", "margin"
        ),
        [("a", 0)],
    )


def test_training_enforces_sample_size_and_language_limits(spark):
    train_df = labelled(
        spark, [(f"l{seed % 3}", random_text(100, seed, "abc")) for seed in range(300)]
    )
    sampled_model = train_language_model(train_df, sample_texts=5, excerpt_chars=20)
    assert (
        len(sampled_model.languages) == 3 and max(sampled_model.sample_sizes) <= 5 * 21
    )
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(train_df, max_languages=2)


def test_empty_tables(spark, model):
    empty_model = train_language_model(labelled(spark, []))
    docs = make_corpus(spark, [(1, "word"), (2, "?")])
    assert_rows_equal(
        identify_languages(docs, empty_model), [(1, "und", 0, 0), (2, "und", 0, 0)]
    )
    assert_rows_equal(drop_unidentified(docs, empty_model).select("doc_id"), [(1,)])
    assert identify_languages(make_corpus(spark, []), model).count() == 0


def test_held_out_accuracy_on_full_dataset(spark, data_dir, documents):
    labelled_docs = queries.read_table(spark, data_dir, "documents")
    predictions = queries.predicted_languages(spark, data_dir).join(
        labelled_docs, "doc_id"
    )
    rows = predictions.select("held_out", "lang", "lang_pred", "text").collect()
    is_correct = [
        row.lang == row.lang_pred
        for row in rows
        if row.held_out and row.lang and row.text
    ]
    assert len(rows) == len(documents) and 0.15 < len(is_correct) / len(rows) < 0.25
    assert sum(is_correct) / len(is_correct) >= 0.98
