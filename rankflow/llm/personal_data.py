"""Personal data (PII) detection using fixed rules, plus bootstrapping to find other formats.

Rule matches are the seeds, and the words next to a seed form context patterns, such as "call me _".
Patterns and identifiers form a bipartite graph whose sides are scored alternately from each other,
following Agichtein and Gravano, "Snowball" (2000). Only built-in DataFrame functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.functions.binding import let
from rankflow.llm.corpus import row_key, text_or_empty, unwrap_row, join_findings
from rankflow.llm.spans import find_matches, sort_spans
from rankflow.llm.staging import store
from rankflow.operators.joins import join_aggregate, prefilter_by_keys
from rankflow.runtime import materialize_with_metric


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    def is_valid_octet(octet: Column) -> Column:
        return F.coalesce(octet.try_cast("int") <= 255, F.lit(False))

    return F.forall(F.split(address, r"\."), is_valid_octet)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0)
    checksum = F.aggregate(
        F.transform(reversed_digits, luhn_term), F.lit(0), lambda acc, x: acc + x
    )
    return F.length(_extract_digits(value)).between(16, 19) & (checksum % 10 == 0)


@dataclass(frozen=True)
class DetectionRule:
    """A regex for one kind of personal data, and a validator for its matches."""

    pattern: str
    is_valid: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers don't affect what matches. They keep matching time
# linear and stack depth constant on long runs of letters or digits.
_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
RULES = {
    "email": DetectionRule(
        rf"(?:\G|(?<![A-Za-z0-9._%+-])){_EMAIL_PATTERN}", lambda _: F.lit(True)
    ),
    "ip": DetectionRule(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets
    ),
    "card": DetectionRule(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": DetectionRule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
}

# Candidate identifiers have six or more characters, and are either groups of digits or a single
# token containing a digit or an at sign.
_IDENTIFIER_PATTERN = (
    r"(?<![\w.%+@-])(?:[+(]?[0-9][ ()./0-9-]{4,}[0-9](?![.-]?[\w@])"
    r"|(?=[A-Za-z_.%+-]*+[0-9@])[\w.%+@-]{5,}\w)"
)
_WORD_PATTERN = r"\p{L}+"
_CONTEXT_CHARACTERS = 80


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for accepting a pattern, and the maximum number of bootstrap iterations."""

    min_support: int = (
        3  # distinct known identifiers of one kind that must occur with the pattern
    )
    min_confidence: float = 0.5
    iterations: int = 3


def find_personal_data(
    documents: DataFrame, bootstrap: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Detect personal data and add ``spans``, an array of (kind, start, end, by_rule, confidence).

    Spans are sorted by kind in the order of `RULES`, then by start. Rule matches have confidence 1
    and are always included. Once an accepted pattern discovers an identifier, all its occurrences
    are tagged. A null or empty text has no spans. Each row gets the spans of its own text, even if
    its id is null or duplicated. Other columns are unchanged.
    """
    mentions = store(_extract_mentions(documents))
    span = F.struct("kind", "start", "end", F.lit(False).alias("by_rule"), "confidence")
    discovered = (
        mentions.join(
            _discover_identifiers(documents, mentions, bootstrap), "identifier"
        )
        .groupBy("row_key")
        .agg(F.collect_set(span).alias("discovered"))
    )
    annotated = join_findings(
        documents, discovered, find_rule_spans(text_or_empty()).alias("ruled")
    )
    spans = F.concat("ruled", F.coalesce("discovered", F.array()))
    return unwrap_row(
        annotated, spans=sort_spans(spans, list(RULES), by=["kind", "start", "end"])
    )


def find_rule_spans(text: Column) -> Column:
    """Return the spans matched by the rules alone. ``text`` must not be null."""

    def apply_rule(kind: str, rule: DetectionRule) -> Column:
        valid_matches = F.filter(
            find_matches(text, rule.pattern), lambda match: rule.is_valid(match.value)
        )
        return F.transform(
            valid_matches,
            lambda match: F.struct(
                F.lit(kind).alias("kind"),
                match.start.alias("start"),
                match.end.alias("end"),
                F.lit(True).alias("by_rule"),
                F.lit(1.0).alias("confidence"),
            ),
        )

    return F.concat(*(apply_rule(kind, rule) for kind, rule in RULES.items()))


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Extract each candidate identifier with its context patterns and, for seeds, its kind.

    A pattern is a side (before or after) and a phrase of one or two words. Identifiers are stored
    only as hashes.
    """
    candidates = documents.select(row_key(), "text").select(
        "row_key", F.inline(find_matches(text_or_empty(), _IDENTIFIER_PATTERN))
    )
    with_context = candidates.withColumns(
        {
            "before": _extract_words(F.right("before", F.lit(_CONTEXT_CHARACTERS))),
            "after": _extract_words(F.left("after", F.lit(_CONTEXT_CHARACTERS))),
        }
    )

    def build_pattern(side: str, *positions: int) -> Column:
        phrase = F.xxhash64(
            *(F.try_element_at(side, F.lit(position)) for position in positions)
        )
        pattern = F.struct(F.lit(side).alias("side"), phrase.alias("phrase"))
        return F.when(F.size(side) >= len(positions), pattern)

    patterns = F.array(
        build_pattern("before", -1),
        build_pattern("before", -2, -1),
        build_pattern("after", 1),
        build_pattern("after", 1, 2),
    )
    return with_context.select(
        "row_key",
        "start",
        "end",
        F.unhex(F.md5("value")).alias("identifier"),
        F.get(find_rule_spans(F.col("value")), 0)["kind"].alias("seed_kind"),
        F.array_compact(patterns).alias("patterns"),
    )


def _discover_identifiers(
    documents: DataFrame, mentions: DataFrame, bootstrap: BootstrapSettings
) -> DataFrame:
    """Return (identifier, kind, confidence) for non-seed identifiers found by bootstrapping."""
    seeds = (
        mentions.where("seed_kind IS NOT NULL")
        .select(
            "identifier",
            F.col("seed_kind").alias("kind"),
            F.lit(1.0).alias("confidence"),
        )
        .distinct()
    )
    edges = _build_pattern_graph(documents, mentions, bootstrap)
    discovered, total = seeds.limit(0), 0.0
    for _ in range(bootstrap.iterations):
        patterns = _score_patterns(edges, seeds.unionByName(discovered), bootstrap)
        scored = _score_identifiers(edges.where("NOT is_seed"), patterns)
        previous_total = total
        discovered, total = materialize_with_metric(
            scored, F.coalesce(F.sum("confidence"), F.lit(0.0))
        )
        if total - previous_total < 1e-9:
            break
    return discovered


def _build_pattern_graph(
    documents: DataFrame, mentions: DataFrame, bootstrap: BootstrapSettings
) -> DataFrame:
    """Return edges (side, phrase, identifier, is_seed, weight) for patterns that could be accepted.

    A pattern's selectivity is the fraction of its phrase's occurrences in the corpus that have an
    identifier on that side; it filters out generic patterns such as "the _". The edge weight is the
    selectivity divided by (identifier count + 1), where the 1 accounts for unseen identifiers.
    """
    pattern_mentions = mentions.select(
        F.inline("patterns"),
        "identifier",
        F.col("seed_kind").isNotNull().alias("is_seed"),
    )
    edges = store(
        pattern_mentions.groupBy(*pattern_mentions.columns).agg(
            F.count("*").alias("mentions")
        )
    )
    patterns = store(
        edges.groupBy("side", "phrase")
        .agg(F.count("*").alias("identifiers"), F.sum("mentions").alias("filled"))
        .where(F.col("identifiers") >= bootstrap.min_support)
    )
    # Map-side partial aggregation avoids shuffling one row per word of the corpus.
    phrase_counts = (
        prefilter_by_keys(_extract_phrases(documents), patterns, "phrase")
        .groupBy("phrase")
        .count()
    )
    weights = (
        phrase_counts.join(patterns, "phrase")
        .withColumn(
            "selectivity", F.least(F.col("filled") / F.col("count"), F.lit(1.0))
        )
        .where(F.col("selectivity") >= bootstrap.min_confidence)
        .selectExpr("side", "phrase", "selectivity / (identifiers + 1) AS weight")
    )
    return store(
        join_aggregate(edges.drop("mentions"), weights, ["side", "phrase"], "inner")
    )


def _extract_phrases(documents: DataFrame) -> DataFrame:
    """Return a row with the phrase hash for each occurrence of a word unigram or bigram."""

    def zip_with_next(words: Column) -> Column:
        return F.arrays_zip(words, F.slice(words, 2, F.size(words)))

    pairs = documents.select(
        F.inline(let(_extract_words(text_or_empty()), zip_with_next))
    ).toDF("word", "next")
    bigram_hash = F.when(F.col("next").isNotNull(), F.xxhash64("word", "next"))
    return pairs.select(
        F.explode(F.array(F.xxhash64("word"), bigram_hash)).alias("phrase")
    )


def _score_patterns(
    edges: DataFrame, known_identifiers: DataFrame, bootstrap: BootstrapSettings
) -> DataFrame:
    """Return the patterns that meet the support and confidence thresholds.

    A pattern's confidence for a kind is the weighted sum of its known identifiers' confidences.
    """
    return (
        edges.join(known_identifiers, "identifier")
        .groupBy("side", "phrase", "kind")
        .agg(
            F.count("*").alias("support"),
            F.expr("sum(weight * confidence) AS confidence"),
        )
        .where(F.col("support") >= bootstrap.min_support)
        .withColumn("confidence", F.round("confidence", 9))
        .where(F.col("confidence") >= bootstrap.min_confidence)
    )


def _score_identifiers(edges: DataFrame, patterns: DataFrame) -> DataFrame:
    """Assign each identifier the kind and confidence of its highest-scoring accepted pattern."""
    return (
        join_aggregate(edges, patterns, ["side", "phrase"], "inner")
        .groupBy("identifier")
        .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        .select("identifier", "best.kind", "best.confidence")
    )
