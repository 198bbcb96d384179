"""Detect and redact credentials, including multi-part ones, using only built-in Spark functions.

Strong matches are always reported. Weak matches, such as a username or host, are not sensitive on
their own. An interval join finds the neighbours of each weak match within the same scope, and the
match is reported only if together they form a complete credential.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.corpus import (
    DOC_KEY,
    select_keyed_rows,
    select_keyed_texts,
    checkpoint,
)

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

MAX_GAP = 200
PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class CredentialPattern:
    """Detection rule for one kind of credential part.

    Attributes:
        pattern: a Java regular expression that must not match the empty string.
        required: a validation regex that must be found within the match. Failing matches are dropped, not retried.
    """

    kind: str
    role: str | None
    pattern: str
    is_strong: bool = False
    required: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"""[^\s"',;]++"""
_URL_FIELD_PATTERN = r"[^\s:/@]++"

# Default detection rules. Findings with the same start offset are listed in this order.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        is_strong=True,
        required=rf"^\w+{_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]{{6}}",
    ),
    CredentialPattern("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}+", is_strong=True),
    CredentialPattern("hex", SECRET, r"[0-9a-f]{24,}+", is_strong=True),
    CredentialPattern(
        "account",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name|[_ ]?id)?|login|account_?name|(?:client|account|key|app)_?s?id){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    CredentialPattern(
        "netrc_login",
        IDENTIFIER,
        rf"machine\s++{_VALUE_PATTERN}\s++login\s++{_VALUE_PATTERN}(?=\s++password\s)",
    ),
    CredentialPattern(
        "option_user",
        IDENTIFIER,
        r"-(?<![^\s-]-)(?:u|-user(?:name)?)\x20++[A-Za-z][^\s:]*+",
    ),
    CredentialPattern("session", IDENTIFIER, r"ASIA[A-Z0-9]{16}(?![A-Z0-9])"),
    CredentialPattern(
        "url_user",
        IDENTIFIER,
        rf"(?<=://){_URL_FIELD_PATTERN}(?=:{_URL_FIELD_PATTERN}@)",
    ),
    CredentialPattern(
        "url_password", SECRET, rf"(?<=:)(?<!mailto:){_URL_FIELD_PATTERN}(?=@)"
    ),
    CredentialPattern(
        "passphrase",
        SECRET,
        rf"(?i)(?<![a-z])(?:pwd|pass(?:word|wd|phrase)?|pin|secret){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    CredentialPattern(
        "named_key",
        SECRET,
        rf"(?i)(?:account|access|app|auth|private|secret)[_-]?key{_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    CredentialPattern(
        "netrc_password",
        SECRET,
        r"password(?<=\slogin\s{1,20}\S{1,100}\s{1,20}password)\s++\S++",
    ),
    CredentialPattern(
        "option_password",
        SECRET,
        r"--pass(?:word)?\x20++\S++|(?<=:)(?<=\s-(?:u|-user)\x20[^\s:]{1,100}:)\S++",
    ),
    CredentialPattern(
        "random_key",
        SECRET,
        r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,64}+(?![A-Za-z0-9+/])",
        required=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint|url){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    CredentialPattern(
        "address",
        ENDPOINT,
        r"(?<=://|@)[\w.-]++(?::\d{2,5})?(?![\w:])|(?<![\w.-])[\w.-]++:\d{2,5}\b",
        required=r"\.",
    ),
)

# A blank line or a "[section]" header starts a new scope.
_SCOPE_BREAK = CredentialPattern(
    "break", None, r"\n[ \t\r]*+(?=\n|\[[\w .-]++\][ \t\r]*+\n)"
)


def find_secrets(
    docs: DataFrame,
    parts: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Find the credential parts in each text, using leftmost, non-overlapping matches for each pattern.

    A weak match is reported only with supporting matches in the same scope, within ``max_gap`` characters:

    - an identifier requires a secret, and a secret requires an identifier;
    - an endpoint requires a strong secret, or both an identifier and a secret.

    A weak match that overlaps a strong match with the same role is dropped as redundant.

    Null and empty texts have no findings. Findings depend only on the row's text, even if its id is null
    or duplicated, and other columns are ignored. Findings with the same start follow the order of ``parts``.
    Long texts are not truncated, and empty input returns an empty result.

    Returns:
        One row per input row, with ``doc_id`` and ``findings`` sorted by position. Each finding has ``kind``,
        ``start`` and ``end`` (zero-based code point offsets, end exclusive) and ``is_strong``.
    """
    keyed_docs = select_keyed_texts(docs)
    finding = F.struct(
        "start",
        "kind_no",
        F.struct("kind", "start", "end", "is_strong").alias("finding"),
    )
    findings_by_doc = (
        _find_credential_parts(keyed_docs, parts, max_gap)
        .groupBy(DOC_KEY)
        .agg(F.sort_array(F.collect_list(finding)).alias("found"))
    )
    findings = F.coalesce("found.finding", F.array()).alias("findings")
    return keyed_docs.join(findings_by_doc, DOC_KEY, "left").select("doc_id", findings)


def redact_secrets(
    docs: DataFrame,
    parts: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    max_gap: int = MAX_GAP,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Redact the :func:`find_secrets` findings in ``text``; overlapping or adjacent ones share one placeholder.

    All rows and columns are preserved, and rows without findings or text are unchanged. If an
    ``n_chars`` column exists, it is updated to the new length of each redacted text.
    """
    preceding_window = (
        Window.partitionBy(DOC_KEY)
        .orderBy("start", "kind_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    findings = _find_credential_parts(
        select_keyed_texts(docs), parts, max_gap
    ).withColumn("reached", F.max("byte_end").over(preceding_window))
    gap = F.expr(
        "if(reached >= byte_start, NULL, struct(int(nvl(reached, 0)) AS start, int(byte_start) AS end))"
    )
    gaps = findings.groupBy(DOC_KEY).agg(
        F.sort_array(F.collect_list(gap)).alias("gaps"),
        F.max("byte_end").cast("int").alias("rest"),
    )

    def redact(text_bytes: Column) -> Column:
        clean_segments = F.transform(
            "gaps",
            lambda gap: F.substring(
                text_bytes, gap.start + 1, gap.end - gap.start
            ).cast("string"),
        )
        return F.array_join(
            F.array_append(
                clean_segments, F.substr(text_bytes, F.col("rest") + 1).cast("string")
            ),
            placeholder,
        )

    # Bind the bytes once and slice by byte offset, so the cost is linear in text length for any number of findings.
    redacted = F.transform(F.array(F.col("row.text").cast("binary")), redact)[0]
    rows = select_keyed_rows(docs).join(checkpoint(gaps), DOC_KEY, "left")
    rows = rows.select(
        "row", F.when(F.col("gaps").isNotNull(), redacted).alias("redacted")
    )
    row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return rows.select(row.alias("row")).select("row.*")


def _find_credential_parts(
    docs: DataFrame, parts: Sequence[CredentialPattern], max_gap: int
) -> DataFrame:
    matches = checkpoint(_locate(docs, parts))
    return matches.filter("is_strong").unionByName(
        _confirm_weak_matches(matches, max_gap)
    )


def _extract_matches(rule_index: int, rule: CredentialPattern) -> Column:
    """Return each match's length and distance from the previous match; cumulative sums give the offsets."""

    def build_match_struct(preceding_text: Column, match: Column) -> Column:
        return F.struct(
            F.lit(rule_index).alias("kind_no"),
            F.length(match).alias("chars"),
            F.octet_length(match).alias("bytes"),
            F.length(preceding_text).alias("chars_before"),
            F.octet_length(preceding_text).alias("bytes_before"),
            match.rlike(rule.required).alias("is_valid"),
        )

    return F.zip_with(
        F.split("text", rule.pattern),
        F.regexp_extract_all("text", F.lit(rule.pattern), 0),
        build_match_struct,
    )


def _locate(docs: DataFrame, parts: Sequence[CredentialPattern]) -> DataFrame:
    """Return one row per match in each document, with its offsets and ``scope``."""
    # Prefilter the texts: every finding requires a strong match or an identifier, and most texts have neither.
    prefilters = [
        F.col("text").rlike(rule.pattern)
        for rule in parts
        if rule.is_strong or rule.role == IDENTIFIER
    ]
    rules = [*parts, _SCOPE_BREAK]
    exploded_matches = F.posexplode(
        F.concat(
            *[_extract_matches(*indexed_rule) for indexed_rule in enumerate(rules)]
        )
    ).alias("match_no", "match")
    matches = docs.filter(F.array_contains(F.array(*prefilters), True)).select(
        *DOC_KEY, exploded_matches
    )
    matches = (
        matches.select(*DOC_KEY, "match_no", "match.*")
        .filter("chars IS NOT NULL")
        .distinct()
    )

    def get_rule_attribute(name: str) -> Column:
        return F.array(*[F.lit(getattr(rule, name)) for rule in rules])[
            F.col("kind_no")
        ]

    rule_window = Window.partitionBy(*DOC_KEY, "kind_no").orderBy("match_no")
    end, byte_end = (
        F.sum(F.col(unit) + F.col(f"{unit}_before")).over(rule_window)
        for unit in ("chars", "bytes")
    )
    matches_with_offsets = matches.repartition(*DOC_KEY).withColumns(
        {
            "start": end - F.col("chars"),
            "end": end,
            "byte_start": byte_end - F.col("bytes"),
            "byte_end": byte_end,
            **{
                name: get_rule_attribute(name) for name in ("kind", "role", "is_strong")
            },
        }
    )
    scope = F.count_if(F.col("role").isNull()).over(
        Window.partitionBy(DOC_KEY).orderBy("start")
    )
    return (
        matches_with_offsets.withColumn("scope", scope)
        .filter("is_valid AND role IS NOT NULL")
        .select(
            *DOC_KEY,
            "scope",
            "kind_no",
            "kind",
            "role",
            "is_strong",
            "start",
            "end",
            "byte_start",
            "byte_end",
        )
    )


def _confirm_weak_matches(matches: DataFrame, max_gap: int) -> DataFrame:
    """Return the weak matches that form a complete credential with nearby matches.

    The interval join uses bins sized to the maximum gap, which bounds the number of candidate pairs
    per match regardless of scope length.
    """

    def explode_bins(padding: int) -> Column:
        bin_width = max_gap + 1
        return F.expr(
            f"explode(sequence((start - {padding}) div {bin_width}, (end + {padding}) div {bin_width})) AS bin"
        )

    weak_matches = matches.filter("NOT is_strong").select("*", explode_bins(max_gap))
    candidates = matches.select(
        *DOC_KEY,
        "scope",
        F.struct("role", "is_strong", "start", "end").alias("other"),
        explode_bins(0),
    )
    nearby_pairs = weak_matches.join(candidates, [*DOC_KEY, "scope", "bin"]).filter(
        f"other.start <= end + {max_gap} AND start <= other.end + {max_gap}"
    )
    overlaps = "other.start < end AND start < other.end"
    neighbour_flags = nearby_pairs.groupBy(matches.columns).agg(
        F.expr(f"bool_or(other.role = '{IDENTIFIER}') AS has_identifier"),
        F.expr(f"bool_or(other.role = '{SECRET}') AS has_secret"),
        F.expr(
            f"bool_or(other.role = '{SECRET}' AND other.is_strong) AS has_strong_secret"
        ),
        F.expr(
            f"bool_or(other.role = role AND other.is_strong AND {overlaps}) AS is_known"
        ),
    )
    is_complete = f"""
        CASE role
            WHEN '{IDENTIFIER}' THEN has_secret
            WHEN '{SECRET}' THEN has_identifier
            ELSE has_strong_secret OR has_identifier AND has_secret
        END"""
    return neighbour_flags.filter(f"NOT is_known AND {is_complete}").select(
        matches.columns
    )
