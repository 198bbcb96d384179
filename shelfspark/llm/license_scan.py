"""Licence detection by sentence matching (German, Manabe and Inoue, 2010), using only built-in Spark functions.

Each text is converted to a sequence of sentence identifiers, with gap markers for unrecognised sentences.
Ordered rules then map contiguous identifiers to licence names. The scan is row-wise and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm import license_rules
from shelfspark.llm.corpus import select_texts
from shelfspark.llm.license_rules import (
    CATEGORIES,
    NONE,
    OTHER_LICENSE,
    OTHER_LICENSE_PATTERN,
    UNKNOWN,
    LicenseRule,
)

# A period is not a sentence boundary in "v." or after a company suffix followed by lowercase text.
_ABBREVIATION_PATTERN = r"(?<=\b[vV]\.)|(?<=\b(?:Inc|Ltd|LLC|Corp|Co)\.)\W{0,40}+\p{Ll}"

# Notices are wrapped and often commented out, so a line break ends a sentence only before a line without words.
_SENTENCE_END_PATTERN = (
    rf"\.(?=[^\w.,]|$)(?!{_ABBREVIATION_PATTERN})|\n[^\p{{L}}\p{{N}}\n]*+\n"
)
_GAP_MARKER = "-"


def find_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = license_rules.RULES,
    sentence_patterns: Mapping[str, str] = license_rules.SENTENCE_PATTERNS,
    qualifier_patterns: Mapping[str, str] = license_rules.QUALIFIER_PATTERNS,
    keyword_pattern: str = license_rules.KEYWORD_PATTERN,
) -> DataFrame:
    """Detect the licences declared in each document.

    Texts with no known sentence, including null and empty texts, have no licences and the category ``none``.
    Each row is evaluated on its text alone, even if its id is null or duplicated. Other columns are ignored.
    Long texts are not truncated, and empty input produces an empty result.

    Returns:
        One row per input row, with ``doc_id``, the recognised ``sentences`` and distinct ``licenses`` (both
        in text order), ``unmatched`` and ``category``. ``unmatched`` lists recognised sentences that match no
        rule, indicating modified or partial terms or, for ``under_other``, a licence with no rules.
        ``category`` is the most restrictive one found, with unmatched sentences treated as ``unknown``.
    """
    sentences = _extract_normalised_sentences(F.col("text"), keyword_pattern)
    identifiers = F.transform(
        sentences,
        lambda sentence: _classify_sentence(
            sentence, sentence_patterns, qualifier_patterns, rules
        ),
    )
    sequence = F.when(
        F.col("text").rlike(f"(?i){keyword_pattern}"), F.flatten(identifiers)
    ).otherwise(F.array())
    with_sequence = _evaluate_once(select_texts(docs), "sequence", sequence).drop(
        "text"
    )
    with_rule_matches = _evaluate_once(
        with_sequence, "outcome", _apply_rules(F.col("sequence"), rules)
    )

    def lookup_rule_values(values: Sequence, rule_indices: Column) -> Column:
        return F.transform(
            rule_indices, lambda rule_index: F.lit(list(values))[rule_index]
        )

    matched_rules = F.array_compact(
        F.transform("outcome", lambda token: token.try_cast("int"))
    )
    primary_rules = F.array_except(
        matched_rules,
        F.lit([i for i, rule in enumerate(rules) if rule.is_fallback]).cast(
            "array<int>"
        ),
    )
    selected_rules = F.when(F.size(primary_rules) > 0, primary_rules).otherwise(
        matched_rules
    )
    unmatched = F.filter(
        "outcome", lambda token: token.isin(*sentence_patterns, OTHER_LICENSE)
    )
    min_category_rank = F.when(
        F.size(unmatched) > 0, CATEGORIES.index(UNKNOWN)
    ).otherwise(CATEGORIES.index(NONE))
    rule_category_rank = F.array_max(
        lookup_rule_values(
            [CATEGORIES.index(rule.category) for rule in rules], selected_rules
        )
    )
    return with_rule_matches.select(
        "doc_id",
        F.array_remove("sequence", _GAP_MARKER).alias("sentences"),
        F.array_distinct(
            lookup_rule_values([rule.license for rule in rules], selected_rules)
        ).alias("licenses"),
        unmatched.alias("unmatched"),
        F.lit(list(CATEGORIES))[
            F.greatest(rule_category_rank, min_category_rank)
        ].alias("category"),
    )


def _evaluate_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator so the optimizer cannot inline it into downstream expressions or filters."""
    return df.withColumn(name, F.explode_outer(F.array(value)))


def _extract_normalised_sentences(text: Column, keyword_pattern: str) -> Column:
    """Split text into normalised sentences, replacing those without a keyword with null.

    Fragments without two consecutive letters, such as list markers, are dropped.
    """

    def normalise(sentence: Column) -> Column:
        us_spelling = F.replace(F.lower(sentence), F.lit("licenc"), F.lit("licens"))
        versions_normalised = F.regexp_replace(
            F.regexp_replace(us_spelling, r"(?<=\d)\+", " or later"), r"v(?=\d)", " "
        )
        return F.trim(F.regexp_replace(versions_normalised, r"[^\p{L}\p{N}]+", " "))

    sentences = F.filter(
        F.split(text, _SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(r"\p{L}{2}"),
    )
    return F.transform(
        sentences,
        lambda sentence: F.when(
            sentence.rlike(f"(?i){keyword_pattern}"), normalise(sentence)
        ),
    )


def _classify_sentence(
    sentence: Column,
    sentence_patterns: Mapping[str, str],
    qualifier_patterns: Mapping[str, str],
    rules: Sequence[LicenseRule],
) -> Column:
    """Return the identifiers matched in a sentence, or a gap marker if there are none.

    An identifier that starts a rule with qualifiers is followed by the qualifiers found after it in the sentence.
    """
    qualified_ids = sorted(
        {
            rule.sequence[0]
            for rule in rules
            if qualifier_patterns.keys() & set(rule.sequence)
        }
    )

    def with_qualifiers(match: Column) -> Column:
        qualifiers = _find_pattern_matches(
            F.substr(sentence, match.reach + 1), qualifier_patterns
        )["identifier"]
        return F.array_prepend(
            F.when(match.identifier.isin(qualified_ids), qualifiers).otherwise(
                F.array()
            ),
            match.identifier,
        )

    is_known = sentence.rlike(rf"\b(?:{'|'.join(sentence_patterns.values())})\b")
    identifiers = F.flatten(
        F.transform(_find_pattern_matches(sentence, sentence_patterns), with_qualifiers)
    )
    is_other_license = sentence.rlike(rf"\b(?:{OTHER_LICENSE_PATTERN})")
    return (
        F.when(is_known, identifiers)
        .when(is_other_license, F.lit([OTHER_LICENSE]))
        .otherwise(F.lit([_GAP_MARKER]))
    )


def _find_pattern_matches(text: Column, patterns: Mapping[str, str]) -> Column:
    """Return the first-match end offset (``reach``) and ``identifier`` of each matching pattern, sorted by offset."""

    def find_first_match(identifier: str, pattern: str) -> Column:
        end_offset = F.length(F.regexp_extract(text, rf"^.*?\b(?:{pattern})\b", 0))
        return F.struct(
            end_offset.alias("reach"), F.lit(identifier).alias("identifier")
        )

    matches = F.array(*[find_first_match(*entry) for entry in patterns.items()])
    return F.sort_array(F.filter(matches, lambda match: match.reach > 0))


def _apply_rules(sequence: Column, rules: Sequence[LicenseRule]) -> Column:
    """Replace each run of identifiers that matches a rule with that rule's index."""
    encoded = F.concat(F.lit("<"), F.array_join(sequence, "><"), F.lit(">"))
    for rule_index, rule in enumerate(rules):
        encoded = F.replace(
            encoded, F.lit(f"<{'><'.join(rule.sequence)}>"), F.lit(f"<{rule_index}>")
        )
    return F.regexp_extract_all(encoded, F.lit(r"\w+"), 0)
