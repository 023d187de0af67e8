"""Small test corpora and helpers. All text in these tests is synthetic."""

import random
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.tables import make_df

Document = tuple[int | None, str | None]

# Null, empty and whitespace-only text, a duplicate row, a duplicate id and a null id.
EDGE_CASE_DOCUMENTS = [
    (901, None),
    (902, ""),
    (903, " \t\n\r\v\f"),
    (904, "É 😀 漢字 x\0y   İß"),
    (905, "the same row twice"),
    (905, "the same row twice"),
    (906, "one id"),
    (906, "two texts under it"),
    (None, "no id at all"),
]

# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "row_key",
    "node",
    "lines",
    "dropped",
    "finds",
    "ruled",
    "odd.name",
]


def documents(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Build a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    docs_df = make_df(spark, "doc_id bigint, text string", rows).coalesce(3)
    return docs_df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_documents(result_df: DataFrame) -> list[Document]:
    """Collect (doc_id, text) pairs, asserting that the extra columns are preserved."""
    rows = result_df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return [(row.doc_id, row.text) for row in rows]


def prose(
    seed: int, words: int, syllables: str = "ba ne ri to ul ka shi mo en dra"
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(words)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", ascii_lower(text))


def connected_component_ids(
    ids: Sequence[int | None], adjacency: Sequence[Sequence[int]]
) -> list[int | None]:
    """Return the minimum non-null id in each row's connected component."""
    component_ids = []
    for start in range(len(ids)):
        visited, frontier = {start}, {start}
        while (
            frontier := {neighbor for node in frontier for neighbor in adjacency[node]}
            - visited
        ):
            visited |= frontier
        component_ids.append(
            min((ids[node] for node in visited if ids[node] is not None), default=None)
        )
    return component_ids
