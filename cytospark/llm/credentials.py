"""Detect credentials in text, including multi-part credentials.

Strong matches are always reported. Weak matches, such as user names or URLs, are too common for
that, so they are reported only when a complementary match is nearby in the same paragraph: a
secret pairs with an identifier or an endpoint, and vice versa.
Implemented entirely with Spark SQL expressions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytospark.execution.checkpoints import materialise
from cytospark.llm.documents import join_by_id, deduplicate_by_id, select_texts

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class CredentialRule(NamedTuple):
    """A detection rule: a Java regex whose only capturing group is the finding and ends the match.

    Matching is left to right and non-overlapping; findings shorter than ``min_chars`` are dropped
    afterwards. ``cues`` is a substring prefilter: a text containing none of them cannot match and
    is skipped.
    """

    kind: str
    role: str
    is_strong: bool
    pattern: str
    min_chars: int = 1
    cues: Sequence[str] = ("",)


def _assignment_pattern(names: str, value: str) -> str:
    return rf"""(?i:{names})["']?\x20*[:=]\x20*["']?({value}+)"""


_ASSIGNMENT_OPERATORS = (":", "=")
_VALUE_CHARS = "[A-Za-z0-9+/_.=-]"
_UNQUOTED_CHARS = r"""[^\s"'<>,;]"""
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_WEAK_SECRET_NAMES = "password|passwd|pwd|passphrase|secret|secret_?(?:access_?)?key"
_LOGIN_NAMES = "user(?:_?name|_?id)?|login|client_?id|account_?(?:name|sid)|key_?id"

RULES = (
    CredentialRule(
        "assign",
        SECRET,
        True,
        _assignment_pattern(_SECRET_NAMES, _VALUE_CHARS),
        12,
        _ASSIGNMENT_OPERATORS,
    ),
    CredentialRule("access", IDENTIFIER, True, "(AKIA[A-Z0-9]{14,})", cues=("AKIA",)),
    CredentialRule("hex", SECRET, True, "([0-9a-f]{16,})"),
    CredentialRule(
        "password",
        SECRET,
        False,
        _assignment_pattern(_WEAK_SECRET_NAMES, _UNQUOTED_CHARS),
        4,
        _ASSIGNMENT_OPERATORS,
    ),
    CredentialRule(
        "key", SECRET, False, "(?<![A-Za-z0-9+/])([A-Za-z0-9+/]{40,}={0,2})"
    ),
    CredentialRule(
        "login",
        IDENTIFIER,
        False,
        _assignment_pattern(_LOGIN_NAMES, _UNQUOTED_CHARS),
        3,
        _ASSIGNMENT_OPERATORS,
    ),
    CredentialRule(
        "url",
        ENDPOINT,
        False,
        rf"(?<![a-z])([a-z][a-z0-9+]{{1,15}}://{_UNQUOTED_CHARS}+)",
        cues=("://",),
    ),
    CredentialRule(
        "host",
        ENDPOINT,
        False,
        _assignment_pattern("host(?:name)?|server|endpoint", _UNQUOTED_CHARS),
        4,
        _ASSIGNMENT_OPERATORS,
    ),
)

_PARAGRAPH_BREAK = CredentialRule("break", "break", False, r"(\n[ \t\r]*\n)")


def find_credentials(
    docs: DataFrame,
    rules: Sequence[CredentialRule] = RULES,
    max_distance: int = 200,
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``(doc_id, spans)``, with spans as ``(start, end, kind, is_strong)`` structs.

    Offsets are zero-based code point positions with exclusive ends. Spans are sorted by start, then
    by rule order. Complementary matches are paired if at most ``max_distance`` characters apart. A
    weak span is dropped if a strong span or an earlier rule's span starts at the same offset. Null
    and empty texts have no spans. Rows with a null id are dropped, and duplicate ids resolve to the
    lexicographically greatest text.

    For an assignment, the span covers only the value. With ``whole_matches``, a strong span covers
    the full regex match, so it starts at the name.
    """
    unique_docs = deduplicate_by_id(docs)
    candidates = materialise(_find_candidates(select_texts(unique_docs), rules))
    findings = candidates.filter("is_strong").unionByName(
        _find_paired_weak_candidates(candidates, max_distance)
    )
    if whole_matches:
        findings = findings.withColumn(
            "start", F.expr("if(is_strong, match_start, start)")
        )
    sorted_spans = F.sort_array(
        F.collect_set(F.struct("start", "rule", "end", "kind", "is_strong"))
    )
    spans = findings.groupBy("doc_id").agg(
        F.transform(sorted_spans, lambda span: span.dropFields("rule")).alias("spans")
    )
    empty_spans = F.array().cast(spans.schema["spans"].dataType.simpleString())
    ids = unique_docs.select(F.col("doc_id").cast("bigint"))
    return join_by_id(ids, spans).withColumn("spans", F.coalesce("spans", empty_spans))


def _find_candidates(texts: DataFrame, rules: Sequence[CredentialRule]) -> DataFrame:
    """Return every candidate match with its offsets and paragraph index (``scope``)."""
    rules = [*rules, _PARAGRAPH_BREAK]
    matches = F.concat(
        *(_match_offsets(rule, rule_index) for rule_index, rule in enumerate(rules))
    )
    exploded = texts.select("doc_id", F.posexplode(matches)).select(
        "doc_id", "pos", "col.*"
    )

    def rule_field(field: str) -> Column:
        return F.array(*(F.lit(getattr(rule, field)) for rule in rules))[
            F.col("rule")
        ].alias(field)

    end = F.sum("advance").over(Window.partitionBy("doc_id", "rule").orderBy("pos"))
    with_offsets = exploded.repartition("doc_id").select(
        "doc_id",
        "rule",
        (end - F.col("width")).alias("start"),
        (end - F.col("match_width")).alias("match_start"),
        end.alias("end"),
        *map(rule_field, ("kind", "role", "is_strong", "min_chars")),
    )
    is_break = F.col("rule") == len(rules) - 1
    doc_window = Window.partitionBy("doc_id").orderBy(
        "start", F.desc("is_strong"), "rule"
    )
    return (
        with_offsets.filter(F.col("end") - F.col("start") >= F.col("min_chars"))
        .withColumns(
            {
                "scope": F.count_if(is_break).over(doc_window),
                "is_shadowed": F.lag("start")
                .over(doc_window)
                .eqNullSafe(F.col("start")),
            }
        )
        .filter(~is_break & (F.col("is_strong") | ~F.col("is_shadowed")))
        .drop("min_chars", "is_shadowed")
    )


def _match_offsets(rule: CredentialRule, rule_index: int) -> Column:
    """Return each match's end relative to the previous end, its finding length and full length."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, 1).alias("finding"),
    )
    relative_offsets = F.transform(
        F.filter(parts, lambda part: part["match"].isNotNull()),
        lambda part: F.struct(
            F.lit(rule_index).alias("rule"),
            (F.length(part["gap"]) + F.length(part["match"])).alias("advance"),
            F.length(part["finding"]).alias("width"),
            F.length(part["match"]).alias("match_width"),
        ),
    )
    has_cue = F.greatest(F.lit(False), *(text.contains(cue) for cue in rule.cues))
    return F.when(has_cue & text.rlike(rule.pattern), relative_offsets).otherwise(
        F.array()
    )


def _find_paired_weak_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Return weak candidates within ``max_distance`` of a complementary one; rows may repeat.

    The range join runs as an equi-join on bins sized to ``max_distance``. Candidates that overlap a
    bin are first aggregated into one bounding interval, which is in range of a weak candidate only
    if one of them is. This avoids a pairwise join however dense the candidates are.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return F.explode(
            F.sequence(
                F.floor(start / (max_distance + 1)), F.floor(end / (max_distance + 1))
            )
        )

    start = F.col("start")
    end = F.col("end")
    is_secret = F.col("role") == SECRET
    bin_bounds = (
        candidates.withColumn("bin", explode_bins(start, end))
        .groupBy("doc_id", "scope", "bin", is_secret.alias("is_secret"))
        .agg(F.min(start).alias("low"), F.max(end).alias("high"))
    )
    weak_candidates = candidates.filter("NOT is_strong").withColumn(
        "is_secret", ~is_secret
    )
    return (
        weak_candidates.withColumn(
            "bin", explode_bins(start - max_distance, end + max_distance)
        )
        .join(bin_bounds.hint("shuffle_hash"), ["doc_id", "scope", "bin", "is_secret"])
        .filter(
            (F.col("low") <= end + max_distance)
            & (F.col("high") >= start - max_distance)
        )
        .select(candidates.columns)
    )
