from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rankflow.llm.line_dedup import drop_common_lines
from rankflow.llm.staging import BROADCAST_LIMIT_CONF
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    documents,
    collect_documents,
    prose,
)
from tests.support.compare import assert_same_rows

FOOTER = "This footer is printed under every single page."


def reference_line_dedup(rows):
    def normalise(line):
        return ascii_lower(line).strip(" \t\n\v\f\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)] |= {doc_id} - {None}
    canonical_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= 5 and len(line) >= 40
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalise(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("broadcast_limit", [0, 1 << 20])
def test_line_dedup_matches_reference(spark, configure, broadcast_limit):
    configure(BROADCAST_LIMIT_CONF, broadcast_limit)
    too_short = "😀" * 39
    at_min_length = "é" * 40
    accented = "É" * 40
    rows = [
        *(
            (
                i,
                f"{prose(i, 12)}\n\t{FOOTER.upper()} \r\n{too_short}\n{at_min_length}\n",
            )
            for i in range(5)
        ),
        *((10 + i, f"{prose(99, 20)}\n{prose(99, 20)}\n{accented}") for i in range(4)),
        *[(20, f"{FOOTER}\nmiddle\n{FOOTER}")] * 2,
        (20, f"first\n{FOOTER}"),
        (21, "\n".join([FOOTER, "x"] * 20_000)),
        (22, FOOTER),
        (30, f"{FOOTER}\n{FOOTER}\n {at_min_length}"),
        (None, FOOTER),
        *EDGE_CASE_DOCUMENTS,
    ]
    result_df = drop_common_lines(
        documents(spark, rows).withColumn("N_Lines", F.lit("stale"))
    )
    assert_same_rows(
        result_df.select("doc_id", "text", "n_lines", "n_dropped"),
        reference_line_dedup(rows),
    )
    assert {(20, "middle"), (20, "first"), (22, "")} <= set(
        collect_documents(result_df)
    )


def test_duplicate_rows_count_as_one_document(spark):
    assert (
        collect_documents(
            drop_common_lines(documents(spark, [(1, FOOTER), (2, FOOTER)] * 3))
        )
        == [
            (1, FOOTER),
            (2, FOOTER),
        ]
        * 3
    )
