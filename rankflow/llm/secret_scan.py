"""Detect credentials in text and classify them by their number of owners in the corpus.

A value shared by many unrelated owners was copied from documentation or a template. A value with a
single owner is likely live, however many repositories contain it. Only built-in DataFrame
functions are used, and values are hashed before they are shuffled or stored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.functions.binding import let
from rankflow.llm.corpus import row_key, text_or_empty, unwrap_row, join_findings
from rankflow.llm.spans import find_matches, sort_spans
from rankflow.llm.staging import store
from rankflow.operators.joins import join_aggregate

_SECRET_NAMES = "password|passwd|secret|token|api_?key"

# Regex for each kind of secret. The first capture group is the secret value.
RULES = {
    "assign": rf"""(?i:{_SECRET_NAMES})["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{12,})",
    "hex": r"([0-9a-f]{32,})",
}
_MIN_VALUE_LENGTH = 8

# A long token with digits and mixed-case letters. The pattern alone is too weak a signal to report.
_OPAQUE_TOKEN_PATTERN = r"(?<![\w+-])(?=[\w+-]{20})(?=[\w+-]*?[0-9])(?=[\w+-]*?[a-z])(?=[\w+-]*?[A-Z])([\w+-]+)"
_MIN_DISTINCT_CHARACTERS = 14
KINDS = [*RULES, "opaque"]


def find_secrets(
    documents: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    min_example_owners: int = 3,
) -> DataFrame:
    """Add a ``spans`` array of (kind, start, end, by_rule, verdict, repositories, owners).

    ``repository`` and ``owner`` name the columns that identify a document's origin. A value's
    verdict is ``live`` with at most one owner, ``example`` with at least ``min_example_owners``,
    and ``shared`` in between. Matches of `RULES` are reported regardless of verdict; other
    random-looking tokens are reported as kind ``opaque`` only if they are live. Spans are sorted by
    start, then in the order of `KINDS`.

    A null or empty text has no spans. Null owners and repositories are not counted, and duplicate
    rows count once. Other columns are unchanged.
    """
    candidates = store(_extract_candidates(documents, repository, owner))
    span = F.struct(
        "kind", "start", "end", "by_rule", "verdict", "repositories", "owners"
    )
    findings = (
        join_aggregate(
            candidates,
            classify_by_ownership(candidates, min_example_owners),
            "value_hash",
            "inner",
        )
        .where("by_rule OR verdict = 'live'")
        .groupBy("row_key")
        .agg(
            sort_spans(F.collect_set(span), KINDS, by=["start", "kind"]).alias("spans")
        )
    )
    return unwrap_row(
        join_findings(documents, findings), spans=F.coalesce("spans", F.array())
    )


def classify_by_ownership(
    candidates: DataFrame, min_example_owners: int = 3
) -> DataFrame:
    """Count the repositories and owners of each value_hash and assign a verdict.

    ``candidates`` has the columns (value_hash, repository, owner). Each task deduplicates its keys
    before every shuffle, so a very common value does not cause skew.
    """
    verdict = (
        F.when(F.col("owners") >= min_example_owners, "example")
        .when(F.col("owners") > 1, "shared")
        .otherwise("live")
    )
    return (
        candidates.groupBy("value_hash", "owner")
        .agg(F.count_distinct("repository").alias("repositories"))
        .groupBy("value_hash")
        .agg(
            F.sum("repositories").alias("repositories"),
            F.count("owner").alias("owners"),
        )
        .withColumn("verdict", verdict)
    )


def _extract_candidates(documents: DataFrame, repository: str, owner: str) -> DataFrame:
    origin_cols = F.col(repository).alias("repository"), F.col(owner).alias("owner")
    rule_spans = F.concat(
        *(_find_value_spans(kind, pattern) for kind, pattern in RULES.items())
    )
    return (
        documents.select(row_key(), *origin_cols, "text")
        .select(
            "row_key",
            "repository",
            "owner",
            F.inline(let(rule_spans, _with_opaque_tokens)),
        )
        .withColumns(
            {
                "value_hash": F.unhex(F.sha2("value", 256)),
                "by_rule": F.col("kind") != "opaque",
            }
        )
        .drop("value")
    )


def _find_value_spans(kind: str, pattern: str) -> Column:
    spans = F.transform(
        find_matches(text_or_empty(), pattern),
        lambda match: F.struct(
            F.lit(kind).alias("kind"),
            match.start.alias("start"),
            match.end.alias("end"),
            F.regexp_extract(match.value, pattern, 1).alias("value"),
        ),
    )
    return F.filter(spans, lambda span: F.length(span.value) >= _MIN_VALUE_LENGTH)


def _with_opaque_tokens(ruled: Column) -> Column:
    """Append random-looking tokens to the rule matches, unless a match ends at the same offset."""

    def has_enough_distinct_chars(token: Column) -> Column:
        return (
            F.size(F.array_distinct(F.split(token.value, "")))
            >= _MIN_DISTINCT_CHARACTERS
        )

    tokens = F.filter(
        _find_value_spans("opaque", _OPAQUE_TOKEN_PATTERN), has_enough_distinct_chars
    )
    new_tokens = let(
        ruled["end"],
        lambda ends: F.filter(tokens, lambda t: ~F.array_contains(ends, t.end)),
    )
    return F.concat(ruled, new_tokens)
