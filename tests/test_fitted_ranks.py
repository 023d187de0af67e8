"""Tests comparing iterative and randomised estimators with brute-force implementations."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from rankflow import Sources
from rankflow.analytics import display, kendall
from rankflow.functions.distances import RANK_PAIRS
from rankflow.models import consensus, position_bias, strength, uncertainty
from rankflow.operators.filling import fill_ranks
from rankflow.operators.groups import MAX_GROUP_ROWS_KEY, Groups
from rankflow.operators.keys import LIST_KEYS
from rankflow.plans import models
from rankflow.plans.inputs import CARD_ACTIONS_SQL, DAY_SQL, IMPRESSIONS_ENRICHED_SQL
from rankflow.plans.ranks import MERGED_RANKS_SQL, UNITS_SOLD_SQL
from tests.support import brute_force
from tests.support.brute_force import group_rows
from tests.support.compare import assert_same_rows, run_sql, to_tuples
from tests.support.tables import (
    DAY,
    make_action,
    content,
    make_df,
    make_goods_snapshot,
    make_sources,
    make_ranked_lists,
)


def assert_matches_random_walk(result, merged_ranks, steps):
    expected = [
        (*key, row[0], float(score))
        for key, rows in group_rows(merged_ranks, 2).items()
        for row, score in zip(
            rows,
            brute_force.random_walk_distribution([row[1:4] for row in rows], steps),
        )
    ]
    assert_same_rows([row[:4] for row in result], expected)
    for rows in group_rows(result, 2).values():
        sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
        assert [rank for _, _, rank in sorted_rows] == list(range(1, len(rows) + 1))


def test_random_walk_matches_transition_matrix_reference(spark, odd_dir):
    result = to_tuples(models.walk_consensus_ranks(spark, odd_dir))
    assert_matches_random_walk(
        result, to_tuples(run_sql(MERGED_RANKS_SQL, odd_dir)), steps=20
    )


def test_random_walk_handles_groups_too_large_for_one_task(spark, configure, odd_dir):
    configure(MAX_GROUP_ROWS_KEY, 8)
    merged_ranks = to_tuples(
        run_sql(f"FROM ({MERGED_RANKS_SQL}) WHERE imp_date = {DAY}", odd_dir)
    )
    ranked_lists = make_ranked_lists(spark, merged_ranks)
    assert not ranked_lists.short.isEmpty() and not ranked_lists.long.isEmpty()
    assert_matches_random_walk(
        to_tuples(consensus.rank_by_random_walk(ranked_lists)), merged_ranks, steps=20
    )


def test_median_consensus_is_near_optimal(spark, data_root):
    total_cost = total_min_cost = 0
    result = to_tuples(models.median_consensus_ranks(spark, f"{data_root}/sf0.001"))
    for rows in group_rows(result, 2).values():
        assert sorted(row[4] for row in rows) == list(range(1, len(rows) + 1))
        cost = sum(abs(row[4] - rank) for row in rows for rank in row[1:4])
        min_cost = brute_force.min_footrule_cost([row[1:4] for row in rows])
        assert min_cost <= cost <= 2 * min_cost
        total_cost = total_cost + cost
        total_min_cost = total_min_cost + min_cost
    assert 0 < total_cost <= 1.05 * total_min_cost


@pytest.mark.parametrize("max_rows", [10_000, 8])
def test_selling_strengths_match_brute_force(spark, configure, odd_dir, max_rows):
    configure(MAX_GROUP_ROWS_KEY, max_rows)
    units_sold = run_sql(UNITS_SOLD_SQL, odd_dir)
    sales_by_list = group_rows(to_tuples(units_sold.drop_null()), 2)
    strengths_df = strength.estimate_selling_strengths(
        spark.createDataFrame(units_sold)
    )
    assert_same_rows(
        strengths_df, brute_force.fit_strengths(list(sales_by_list.values()), 10)
    )


@pytest.mark.parametrize("max_rows", [10_000, 8])
def test_slot_biases_match_brute_force(spark, configure, odd_dir, max_rows):
    configure(MAX_GROUP_ROWS_KEY, max_rows)
    item_slot_counts_sql = f"""
        SELECT goods_id || ' ' || cid AS item, slot,
               count(DISTINCT event_id) FILTER (ei = 'imp') AS shown,
               count(DISTINCT event_id) FILTER (ei = 'click')
        FROM ({CARD_ACTIONS_SQL}) GROUP BY ALL HAVING shown > 0
    """
    expected = brute_force.fit_slot_biases(
        to_tuples(run_sql(item_slot_counts_sql, odd_dir).drop_null()), 10
    )
    actions_df = Sources.from_folder(spark, odd_dir).app_actions
    assert_same_rows(position_bias.estimate_slot_biases(actions_df), expected)


def test_bias_is_null_when_first_slot_has_no_clicks(spark):
    rows = [
        make_action(1, "0"),
        make_action(1, "1"),
        make_action(1, "1", ei="click"),
        make_action(1, "2", ei="click"),
    ]
    biases_df = position_bias.estimate_slot_biases(
        make_sources(spark, app_actions=rows).app_actions, 2
    )
    assert_same_rows(biases_df, [(1, 1, 0, None), (2, 1, 1, None)])


def make_random_list(title, n, num_sold, rng):
    """Build ``n`` displayed SPUs; ``num_sold`` have a sales rank and about half a preference rank."""
    sales_ranks = rng.sample([*range(1, num_sold + 1), *[None] * (n - num_sold)], n)
    preference_ranks = [rng.choice([None, rng.randint(1, n)]) for _ in range(n)]
    return [
        (DAY, title, f"spu {i}", i + 1, sales_ranks[i], preference_ranks[i])
        for i in range(n)
    ]


@pytest.mark.parametrize("max_rows", [10_000, 60])
def test_kendall_counts_match_pairwise_brute_force(spark, configure, max_rows):
    configure(MAX_GROUP_ROWS_KEY, max_rows)
    rng = Random(2)
    rows = [
        row
        for n in (1, 2, 4, 5, 17, 270)
        for row in make_random_list(str(n), n, n // 2, rng)
    ]
    imputed_lists = fill_ranks(make_ranked_lists(spark, rows))
    expected = []
    for key, members in group_rows(to_tuples(imputed_lists.rows), 2).items():
        for pair, rank_columns in RANK_PAIRS.items():
            x, y = (int(column[1]) for column in rank_columns)
            diffs = [(a[x] - b[x], a[y] - b[y]) for a, b in combinations(members, 2)]
            concordant = sum(dx * dy > 0 for dx, dy in diffs)
            discordant = sum(dx * dy < 0 for dx, dy in diffs)
            untied_product = sum(dx != 0 for dx, _ in diffs) * sum(
                dy != 0 for _, dy in diffs
            )
            tau = (
                (concordant - discordant) / untied_product**0.5
                if untied_product
                else None
            )
            expected.append((*key, pair, len(members), concordant, discordant, tau))
    assert_same_rows(kendall.compute_kendall_correlations(imputed_lists), expected)


@pytest.mark.parametrize("max_rows", [10_000, 100])
def test_agreement_p_values_approximate_permutation_test(spark, configure, max_rows):
    configure(MAX_GROUP_ROWS_KEY, max_rows)
    rng = Random(4)
    shapes = [
        (1, 1),
        (2, 0),
        (2, 2),
        (5, 3),
        (34, 32),
        (34, 33),
        (120, 1),
        (120, 40),
        (150, 150),
    ]
    rows = [
        row
        for i, shape in enumerate(shapes * 3)
        for row in make_random_list(str(i), *shape, rng)
    ]
    imputed_lists = fill_ranks(make_ranked_lists(spark, rows))
    ranks_by_list = group_rows(
        to_tuples(imputed_lists.rows.select(*LIST_KEYS, "r1", "r2")), 2
    )
    result = to_tuples(uncertainty.compute_agreement_p_values(imputed_lists))

    assert len(result) == sum(len(ranks) > 1 for ranks in ranks_by_list.values())
    for day, title, n, observed, p_value in result:
        ranks = ranks_by_list[day, title]
        assert (n, observed) == (len(ranks), sum(abs(r1 - r2) for r1, r2 in ranks))
        assert p_value == pytest.approx(
            brute_force.permutation_p_value(ranks), abs=0.03
        )
    repartitioned_lists = Groups.of(imputed_lists.rows.repartition(5), LIST_KEYS)
    assert_same_rows(
        uncertainty.compute_agreement_p_values(repartitioned_lists), result
    )


@pytest.mark.parametrize("max_rows", [10_000, 1000])
def test_agreement_p_values_with_skewed_spu(spark, configure, monkeypatch, max_rows):
    configure(MAX_GROUP_ROWS_KEY, max_rows)
    monkeypatch.setattr(uncertainty, "_PLACES_PER_BLOCK", 30 * max_rows)
    rows = [
        (DAY, str(k), f"spu {i}", i, i, None)
        for k in (33, 34, 200)
        for i in range(2, k + 1)
    ]
    rows += [
        (DAY, str(k), "spu 1", 1, 1, r3) for k in (33, 34, 200) for r3 in range(1, 3001)
    ]
    imputed_lists = fill_ranks(make_ranked_lists(spark, rows))
    ranks_by_list = group_rows(
        to_tuples(imputed_lists.rows.select(*LIST_KEYS, "r1", "r2")), 2
    )
    p_values = {
        row[:2]: row[4]
        for row in to_tuples(uncertainty.compute_agreement_p_values(imputed_lists))
    }
    assert p_values == pytest.approx(
        {
            key: brute_force.permutation_p_value(ranks_by_list[key])
            for key in ranks_by_list
        },
        abs=0.03,
    )


def test_bootstrap_intervals_have_expected_tail_probabilities(spark):
    rng = np.random.default_rng(6)
    gaps = {"skewed": rng.exponential(size=10), "even": rng.normal(size=30)}
    gaps |= {"constant": np.full(12, 0.25), "too few days": rng.normal(size=9)}
    rows = [(title, 2, 1 + float(gap), 1.0) for title in gaps for gap in gaps[title]]
    schema = "cid_title string, n bigint, r1_r2 double, r2_r3 double"
    distances_df = make_df(spark, schema, [*rows, ("too few days", 1, None, None)])
    intervals = {
        row.cid_title: row
        for row in uncertainty.bootstrap_gap_intervals(distances_df).collect()
    }

    assert tuple(intervals.pop("constant")) == ("constant", 12, 1.25, 1.0, 0.25, 0.25)
    assert intervals.keys() == {"skewed", "even"}
    for title, row in intervals.items():
        means = rng.choice(gaps[title], size=(100_000, row.days)).mean(axis=1)
        assert np.mean(means < row.gap_low) == pytest.approx(0.025, abs=0.01)
        assert np.mean(means > row.gap_high) == pytest.approx(0.025, abs=0.01)


def test_reach_is_exact_at_low_cardinality(spark, odd_dir):
    exact_reach_sql = f"""
        WITH seen AS (SELECT *, {DAY_SQL} AS day FROM ({IMPRESSIONS_ENRICHED_SQL})
                      WHERE user_id IS NOT NULL AND cid_title IS NOT NULL)
        SELECT imp_date, cid_title, count(*), count(DISTINCT user_id),
               (SELECT count(DISTINCT user_id) FROM seen
                WHERE cid_title = now.cid_title AND now.day - day BETWEEN 0 AND 6)
        FROM seen now GROUP BY imp_date, day, cid_title
    """
    reach_df = display.estimate_title_reach(Sources.from_folder(spark, odd_dir))
    assert_same_rows(reach_df, run_sql(exact_reach_sql, odd_dir))


def test_reach_is_within_tolerance_for_many_returning_users(spark):
    users_by_day = {
        DAY: range(20_000),
        DAY + 6: range(10_000, 30_000),
        DAY + 7: range(29_000, 31_000),
    }
    sources = make_sources(
        spark,
        app_actions=[
            make_action(user_id=u, at=f"{day} 10:00")
            for day in users_by_day
            for u in users_by_day[day]
        ],
        content_snapshots=[content(day=day) for day in users_by_day],
        goods_snapshots=[make_goods_snapshot(day=day) for day in users_by_day],
    )
    reach = display.estimate_title_reach(sources).orderBy("imp_date").collect()
    assert [row.day_users for row in reach] == pytest.approx(
        [20_000, 20_000, 2000], rel=0.04
    )
    assert [row.week_users for row in reach] == pytest.approx(
        [20_000, 30_000, 21_000], rel=0.04
    )
