"""Test the learned models for accuracy on held-out days and for data leakage from those days."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankflow import Days
from rankflow.models import (
    clicks,
    forecast,
    imputation,
    position_bias,
    recommender,
    segments,
    uplift,
)
from rankflow.plans import models
from rankflow.plans.inputs import CARD_ACTIONS_SQL, DAY_SQL
from rankflow.plans.ranks import MERGED_RANKS_SQL, UNITS_SOLD_SQL
from tests.support.brute_force import group_rows
from tests.support.compare import assert_same_rows, run_sql, to_tuples
from tests.support.tables import (
    DAY,
    make_df,
    make_grade,
    make_sources,
    make_ranked_lists,
)

UNITS_SCHEMA = "imp_date bigint, cid_title string, spu string, tot_product_num bigint"
DISTANCES_SCHEMA = (
    "cid_title string, n bigint, r1_r2 double, r2_r3 double, r1_r3 double"
)


def test_recommendations_beat_popularity_baseline_on_held_out_sales(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    sales_table = run_sql(
        f"FROM ({UNITS_SOLD_SQL}) WHERE tot_product_num > 0", data_dir
    )
    sales = to_tuples(sales_table.drop_null())
    train_pairs = {
        (title, spu)
        for day, title, spu, _ in sales
        if day in models.PROPOSAL_TRAINING_DAYS
    }
    held_out_pairs = {(title, spu) for _, title, spu, _ in sales} - train_pairs
    titles_per_spu = Counter(spu for _, spu in train_pairs)
    popular_spus = sorted(titles_per_spu, key=lambda spu: (-titles_per_spu[spu], spu))
    titles = {title for title, _ in train_pairs}
    baseline = {
        (t, s)
        for t in titles
        for s in [s for s in popular_spus if (t, s) not in train_pairs][:10]
    }

    recommended = to_tuples(
        models.proposed_spus(spark, data_dir).select("cid_title", "spu")
    )
    assert Counter(
        title for title, _ in set(recommended) - train_pairs
    ) == dict.fromkeys(titles, 10)
    assert len(set(recommended) & held_out_pairs) > 1.5 * len(baseline & held_out_pairs)


def test_recommends_all_candidates_when_fewer_than_limit(spark, both_ways):
    sales = {"A": "abcde", "B": "ab", "C": "x", None: "y"}
    rows = [(DAY, title, spu, 1) for title, spus in sales.items() for spu in spus]
    units_df = make_df(
        spark, UNITS_SCHEMA, [*rows, (DAY, "C", "returned", -1), (DAY, "D", "a", None)]
    )
    recommended_df = (
        recommender.recommend_spus(units_df)
        .orderBy("rank_num")
        .select("cid_title", "spu")
    )
    spus_by_title = {
        t: "".join(s for (s,) in spus)
        for (t,), spus in group_rows(to_tuples(recommended_df), 1).items()
    }
    assert spus_by_title == {"A": "x", "B": "cdex", "C": "abcde"}


def test_forecast_beats_previous_day_and_constant_baselines(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected_sql = f"""
        WITH sales AS (SELECT *, {DAY_SQL} AS day, unnest(range(8))::INTEGER AS age
                       FROM ({UNITS_SOLD_SQL}) WHERE cid_title IS NOT NULL)
        SELECT strftime(day + age, '%Y%m%d')::BIGINT AS target, cid_title, spu,
               sum(CASE WHEN age = 0 THEN coalesce(tot_product_num, 0) ELSE 0 END)::BIGINT,
               sum(CASE WHEN age = 1 THEN coalesce(tot_product_num, 0) ELSE 0 END)::BIGINT
        FROM sales GROUP BY ALL HAVING max(age) > 0
    """
    expected = [
        row
        for row in to_tuples(run_sql(expected_sql, data_dir))
        if row[0] in models.HELD_OUT_DAYS
    ]
    result = to_tuples(models.sales_forecast(spark, data_dir))
    assert_same_rows([row[:4] for row in result], [row[:4] for row in expected])

    actual, predicted = np.array([row[3:5] for row in result]).T
    mse = np.mean((actual - predicted) ** 2)
    assert predicted.min() >= 0
    assert mse < actual.var()
    assert mse < np.mean(
        [(today - yesterday) ** 2 for *_, today, yesterday in expected]
    )


def test_forecast_has_no_leakage_from_target_day_or_later(spark, odd_dir):
    day = 20211115
    merged_df = spark.createDataFrame(run_sql(MERGED_RANKS_SQL, odd_dir))
    with_future_df, without_future_df = (
        forecast.forecast_units(df, Days.parse(day)).drop(
            "actual_units", "predicted_rank"
        )
        for df in (merged_df, merged_df.where(F.col("imp_date") < day))
    )
    assert not without_future_df.isEmpty()
    assert_same_rows(with_future_df, without_future_df)


def test_forecast_falls_back_to_weekly_mean_without_training_days(spark):
    merged_df = make_ranked_lists(spark, [(DAY, "T", "mug", None, 1, None, 14)]).rows
    forecast_df = forecast.forecast_units(merged_df, Days.parse(DAY + 1))
    assert_same_rows(forecast_df, [(DAY + 1, "T", "mug", 0, 2.0, 1)])


def test_forecast_trains_on_less_than_one_week_of_history(spark):
    sales = [
        (DAY + i, "T", f"spu {n}", None, n, None, n)
        for i in range(4)
        for n in (2, 5, 11)
    ]
    forecast_df = forecast.forecast_units(
        make_ranked_lists(spark, sales).rows, Days.parse(DAY + 4)
    )
    units = sorted(row.predicted_units for row in forecast_df.collect())
    assert units == pytest.approx([2, 5, 11], abs=0.05)


def test_click_prediction_auc_and_brier_score_on_held_out_impressions(spark, data_root):
    result = models.click_predictions(spark, f"{data_root}/sf0.01").toPandas()
    num_positive = result.clicked.sum()
    num_negative = (~result.clicked).sum()
    positive_ranks = result.probability.rank()[result.clicked]
    assert (
        positive_ranks.sum() - num_positive * (num_positive + 1) / 2
    ) / num_positive / num_negative > 0.7
    assert ((result.probability - result.clicked) ** 2).mean() < result.clicked.var(
        ddof=0
    )


def test_click_predictions_handle_edge_cases_without_label_leakage(spark, odd_dir):
    labels_sql = f"""
        WITH cards AS (SELECT DISTINCT * FROM ({CARD_ACTIONS_SQL})
                       WHERE user_id + goods_id IS NOT NULL AND event_time IS NOT NULL)
        SELECT event_id, EXISTS (
            FROM cards WHERE ei = 'click' AND user_id = shown.user_id AND goods_id = shown.goods_id
            AND event_time BETWEEN shown.event_time AND shown.event_time + INTERVAL 10 MINUTE)
        FROM cards shown WHERE ei = 'imp' AND imp_hour >= {DAY}00
    """
    labelled_df = clicks.label_impressions(
        spark.read.parquet(f"{odd_dir}/app_actions.parquet")
    )
    predictions_df = clicks.predict_clicks(labelled_df, DAY * 100)
    assert_same_rows(predictions_df.drop("probability"), run_sql(labels_sql, odd_dir))
    assert all(0 <= row.probability <= 1 for row in predictions_df.collect())

    flipped_df = labelled_df.withColumn(
        "clicked", F.col("clicked") != (F.col("imp_hour") >= DAY * 100)
    )
    flipped_predictions_df = clicks.predict_clicks(flipped_df, DAY * 100)
    assert_same_rows(
        flipped_predictions_df.drop("clicked"), predictions_df.drop("clicked")
    )


def test_segments_are_compact_and_nonempty(spark, data_root):
    result = to_tuples(models.title_segments(spark, f"{data_root}/sf0.01"))
    points = np.array([row[1:4] for row in result])
    labels = np.array([row[4] for row in result])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    "values, expected",
    [
        ([], []),
        ([0.7, 0.2, 0.7], [1, 0, 1]),
        ([0.0] * 50 + [0.4, 0.41, 2.0, 3.0], [0] * 50 + [1, 1, 2, 3]),
    ],
)
def test_segmentation_handles_few_distinct_points(spark, values, expected):
    rows = [(f"{i:02}", 2, value, 0.5, 0.5) for i, value in enumerate(values)]
    segments_df = segments.segment_titles(
        make_df(spark, DISTANCES_SCHEMA, rows)
    ).orderBy("cid_title")
    assert [row.segment for row in segments_df.collect()] == expected


def test_empty_clusters_are_reseeded_from_farthest_points(spark):
    points_df = make_df(spark, "x double", [(0.0,), (1.0,), (5.0,), (9.0,)]).selectExpr(
        "array(x) point"
    )
    assert segments.reseed_empty_clusters(points_df, [[0.5], [-99.0]], 3) == [
        [0.5],
        [9.0],
        [5.0],
    ]


def test_unsold_spus_rank_after_sold_spus_in_predicted_order(spark):
    # The position ranking puts the fifth-best seller last, below ten SPUs with no sales.
    display_order = [0, 1, 2, 3, *range(5, 20), 4]
    rows = [
        (
            day,
            "T",
            str(99 - spu),
            display_order.index(spu) + 1,
            spu + 1 if spu < 10 else None,
            None,
        )
        for day in (DAY, DAY + 9)
        for spu in range(20)
    ]
    imputed_df = imputation.impute_ranks(make_ranked_lists(spark, rows)).rows
    assert_same_rows(
        imputed_df.select("spu", "r2"),
        [(str(99 - spu), spu + 1) for spu in range(20)] * 2,
    )


def test_imputation_beats_constant_baseline_on_masked_ranks(spark):
    rng, n, rows, true_ranks = Random(8), 20, [], {}
    for day in range(DAY, DAY + 10):
        rankings = [
            sorted(range(n), key=lambda spu: spu + rng.gauss(0, 2)) for _ in range(3)
        ]
        for spu in range(n):
            r1, r2, r3 = (ranking.index(spu) + 1 for ranking in rankings)
            true_ranks[day, str(spu)] = r3
            rows.append(
                (day, "T", str(spu), r1, r2, None if rng.random() < 0.3 else r3)
            )
    imputed_lists = imputation.impute_ranks(make_ranked_lists(spark, rows))
    result = imputed_lists.rows.orderBy("imp_date", "r3").collect()

    assert [row.r3 for row in result] == [*range(1, n + 1)] * 10
    observed = [
        (row.imp_date, true_ranks[row.imp_date, row.spu])
        for row in result
        if not row.r3_imputed
    ]
    assert observed == sorted(observed)
    masked, imputed = np.array(
        [(true_ranks[r.imp_date, r.spu], r.r3) for r in result if r.r3_imputed]
    ).T
    assert (
        np.abs(masked - imputed).mean()
        < 0.5 * np.abs(masked - np.median(masked)).mean()
    )


def test_imputed_distances_cover_every_list_and_stay_within_bounds(spark, odd_dir):
    counts_sql = f"""
        SELECT imp_date, cid_title, count(*) AS n, n - count(r1_operation),
               n - count(r2_product_num), n - count(r3_recommendation)
        FROM ({MERGED_RANKS_SQL}) WHERE coalesce(r1_operation, r2_product_num) IS NOT NULL
        GROUP BY 1, 2
    """
    result = to_tuples(models.imputed_distances(spark, odd_dir))
    assert_same_rows([row[:6] for row in result], run_sql(counts_sql, odd_dir))
    assert all(
        0 <= distance <= 1 for row in result if row[2] > 1 for distance in row[6:]
    )


def test_uplift_from_moving_best_seller_to_top_slot(spark):
    slots = [("weak", 1.0), ("ungraded", 2.0), ("strong", 4.0)]
    key_schema = "imp_date bigint, cid_title string, spu string"
    positions_df = make_df(
        spark, f"{key_schema}, new_item_idx double", [(DAY, "Show", *s) for s in slots]
    )
    sources = make_sources(
        spark, preference_grades=[make_grade("weak", 0.1), make_grade("strong", 0.9)]
    )
    sales_rows = [("weak", 4, 2), ("ungraded", 6, 6), ("strong", 10, 5)]
    sales_schema = f"{key_schema}, units bigint, list_units bigint"
    sales_df = make_df(spark, sales_schema, [(DAY, "Show", *row) for row in sales_rows])
    bias_rows = [(1, 100, 1.0), (4, 50, 0.5), (9, 20, 1 / 3), (12, 0, 0.0), (0, 5, 7.0)]
    biases_df = make_df(
        spark, "slot bigint, click_count bigint, bias double", bias_rows
    )

    decay = position_bias.fit_bias_decay(biases_df)
    recommended_df = uplift.recommend_slots(positions_df, sources.preference_grades)
    uplift_df = uplift.estimate_uplift(recommended_df, sales_df, decay)
    # The promoted SPU's five list units double, and the demoted SPU's two are halved.
    assert_same_rows(uplift_df, [("Show", 1, 20, 13, 4.0, None, 0.2)])


def test_uplift_accounts_for_all_units_of_each_title(spark, odd_dir):
    totals_sql = f"SELECT cid_title, sum(tot_product_num)::BIGINT FROM ({UNITS_SOLD_SQL}) GROUP BY 1"
    result = models.reorder_uplift(spark, odd_dir).collect()
    expected = run_sql(totals_sql, odd_dir).drop_null()
    assert_same_rows([(row.cid_title, row.units) for row in result], expected)
    assert all(np.isfinite(row.extra_units) for row in result)
