from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from rankflow.analytics.mapping import (
    find_spu_components,
    suggest_spus,
    extract_trigrams,
)
from rankflow.analytics.similar_titles import find_similar_titles
from rankflow.operators import joins
from rankflow.operators.similarity import generate_candidate_pairs, order_tokens
from rankflow.plans.similarity import BEST_TITLE_MATCHES_SQL, mapping_suggestions
from tests.support.compare import assert_same_rows, run_sql, to_tuples
from tests.support.tables import (
    make_spu_mapping,
    make_df,
    make_goods_snapshot,
    make_sources,
    order,
)


def test_spu_components_handle_long_chains_and_large_star_graphs(spark):
    chain = [f"link {number}" for number in Random(1).sample(range(1000), 300)]
    star = [f"ray {number}" for number in range(200)]
    rows = [
        make_spu_mapping(f"joint {i}", spu)
        for i in range(299)
        for spu in chain[i : i + 2]
    ]
    rows += [make_spu_mapping("", spu) for spu in star * 2]
    rows += [
        make_spu_mapping(None, "alone"),
        make_spu_mapping(None, ""),
        make_spu_mapping("joint 1", None),
    ]
    expected = [
        (spu, min(component), len(component))
        for component in (chain, star)
        for spu in component
    ]
    components_df = find_spu_components(make_sources(spark, spu_map=rows).spu_map)
    assert_same_rows(components_df, [*expected, ("alone", "alone", 1), ("", "", 1)])


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_titles_match_brute_force_jaccard(spark, threshold):
    rng = Random(5)
    spu_sets = {
        f"title {i}": {"gift box", *map(str, rng.sample(range(12), rng.randint(0, 8)))}
        for i in range(60)
    }
    rows = [(title, spu) for title, spus in spu_sets.items() for spu in spus] + [
        (None, "gift box")
    ]
    all_pairs = [
        (
            a,
            b,
            len(spu_sets[a] & spu_sets[b]),
            len(spu_sets[a] & spu_sets[b]) / len(spu_sets[a] | spu_sets[b]),
        )
        for a, b in combinations(sorted(spu_sets), 2)
    ]
    pairs_df = find_similar_titles(
        make_df(spark, "cid_title string, spu string", rows), threshold
    )
    assert_same_rows(pairs_df, [pair for pair in all_pairs if pair[3] >= threshold])


def test_identical_assortment_pairs_are_spread_across_partitions(spark):
    rows = [(f"title {i}", "gift box") for i in range(2000)]
    pairs_df = find_similar_titles(make_df(spark, "cid_title string, spu string", rows))
    partition_sizes = [
        row[1] for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_999_000 and max(partition_sizes) < 1_200_000


def test_token_shared_by_all_sets_generates_no_candidates(spark):
    rows = [(i, token) for i in range(200) for token in ("gift box", f"own {i}")]
    tokens_df = order_tokens(make_df(spark, "id bigint, token string", rows))
    assert generate_candidate_pairs(tokens_df, 0.5).isEmpty()


def test_trigrams_use_unicode_code_points(spark):
    cases = {
        "A b\tC\n　d": ["abc", "bcd"],
        "😀É\r😀": ["É\r😀", "😀É\r"],
        "aaaaa": ["aaa"],
        "a 😀": [],
    }
    titles_df = make_df(spark, "title string", [(title,) for title in cases])
    assert_same_rows(
        titles_df.select("title", extract_trigrams(F.col("title"))), cases.items()
    )


def test_suggestions_use_most_similar_mapped_title(spark):
    sources = make_sources(
        spark,
        spu_map=[
            *(
                make_spu_mapping("abcdef", "second"),
                make_spu_mapping("abcdef", "first"),
                make_spu_mapping("abcdxy", "other"),
            ),
            *(make_spu_mapping("ab", "short"), make_spu_mapping("abcdxyz", None)),
        ],
        goods_snapshots=[
            make_goods_snapshot(1, "abcdef"),
            make_goods_snapshot(2, "ABC def"),
            make_goods_snapshot(3, "abcdxyz"),
        ],
        trade_orders=[
            order("abc DEF"),
            order("cdef"),
            order("def"),
            order("AB"),
            order(None),
        ],
    )
    assert_same_rows(
        suggest_spus(sources),
        [
            *(("ABC def", "abcdef", "first", 1.0), ("abc DEF", "abcdef", "first", 1.0)),
            *(("abcdxyz", "abcdxy", "other", 0.8), ("cdef", "abcdef", "first", 0.5)),
        ],
    )


@pytest.mark.parametrize("tables", ["odd rows", "sf0.01"])
def test_suggestions_have_high_best_match_recall(spark, data_root, odd_dir, tables):
    data_dir = odd_dir if tables == "odd rows" else f"{data_root}/{tables}"
    best_scores = {
        row[0]: row[3] for row in to_tuples(run_sql(BEST_TITLE_MATCHES_SQL, data_dir))
    }
    suggestions = to_tuples(
        mapping_suggestions(spark, data_dir).select("product_title", "similarity")
    )
    assert len(suggestions) == len(dict(suggestions))
    assert all(
        0.5 <= similarity <= best_scores[title] for title, similarity in suggestions
    )
    assert len(best_scores.items() & suggestions) >= 0.98 * len(best_scores) > 0


def test_salted_join_distributes_skewed_key_and_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_PAIRS_PER_TASK", 50)
    rows = [("crowded", i) for i in range(40)] + [("rare", 1), (None, 2)]
    left_df, right_df = (
        make_df(spark, f"key string, {name} bigint", rows) for name in "ab"
    )
    joined_df = joins.salted_join(left_df, right_df, "key")
    assert_same_rows(
        joined_df,
        [
            (left_key, a, b)
            for left_key, a in rows
            for right_key, b in rows
            if left_key and left_key == right_key
        ],
    )
    assert (
        max(
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 800
    )
