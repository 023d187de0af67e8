"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import random
import re

from rankflow.llm.personal_data import (
    BootstrapSettings,
    find_personal_data,
    find_rule_spans,
)
from rankflow.llm.spans import mask_spans
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, collect_documents, prose


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_non_rule_matches(df):
    spans = ((row.text, span) for row in df.collect() for span in row.spans)
    return sorted((s.kind, text[s.start : s.end]) for text, s in spans if not s.by_rule)


def test_rule_spans_match_reference_regexes(spark):
    fragments = [
        *"..  --@+()a_😀\n10",
        "255",
        "256",
        "0" * 12,
        "a@b.c",
        "1.2.3.4",
        "+1 555 0100",
        "9" * 11,
    ]
    fragments += ["4111 1111 1111 1111", "4111-1111-1111-1112"]
    rows = [
        (i, "".join(random.Random(i).choices(fragments, k=i % 40))) for i in range(600)
    ]
    result_df = find_personal_data(documents(spark, rows + EDGE_CASE_DOCUMENTS))
    assert len(collect_documents(result_df)) == len(rows + EDGE_CASE_DOCUMENTS)
    for row in result_df.collect():
        assert [span[:3] for span in row.spans if span.by_rule] == reference_spans(
            row.text
        )


def test_pathological_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1 " * 150_000,
        "a@b" + ".c" * 100_000,
        "é a@b.c " * 20_000,
    ]
    result_df = find_personal_data(documents(spark, list(enumerate(texts))))
    spans = [row.spans for row in result_df.orderBy("doc_id").collect()]
    assert list(map(len, spans)) == [0, 0, 0, 1, 20_000]
    assert spans[-1][-1][:3] == ("email", 159_994, 159_999)


def test_masking_merges_overlapping_spans(spark):
    expected = {
        "😀 a@b.c, 1.2.3.4@b.c é": "😀 #, # é",
        "1.2.3.4": "#",
        "clean": "clean",
        "": "",
    }
    corpus = documents(spark, list(enumerate(expected)))
    result_df = corpus.select(
        "text", mask_spans(corpus.text, find_rule_spans(corpus.text), "#")
    )
    assert dict(result_df.collect()) == expected


def test_bootstrapping_detects_unseen_identifiers_from_seed_patterns(spark):
    local_numbers = [f"030/555 01{i}0" for i in range(4)]
    lines = [f"Ring us on +49 30 555 01{i:02}" for i in range(30)]
    lines += [f"Ring us on {number}" for number in local_numbers]
    # No seed follows "Fax", so this pattern cannot be learned until the second iteration.
    lines += [f"Fax: {number}" for number in [*local_numbers, "555-0199"]]
    # "the" precedes some seeds but mostly other words; "invoice" precedes no known identifier.
    lines += [f"the +49 30 555 02{i:02} the end, the rest, the other" for i in range(9)]
    lines += [
        "the 2024-0001",
        "invoice 2024-0002",
        "invoice 2024-0003",
        "somewhere else 555-0199",
    ]
    rows = [(i, f"{prose(i, 5)}. {line}.") for i, line in enumerate(lines)]
    corpus = documents(spark, rows + rows[-1:])
    phones = [("phone", number) for number in local_numbers * 2]

    single_pass_df = find_personal_data(corpus, BootstrapSettings(iterations=1))
    assert collect_non_rule_matches(single_pass_df) == sorted(phones)
    assert collect_non_rule_matches(find_personal_data(corpus)) == sorted(
        phones + [("phone", "555-0199")] * 3
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        single_pass_df._jdf.queryExecution().executedPlan().toString(),
    )
