"""Queries that fit models to the ranking, click and sales data."""

from pyspark.sql import DataFrame, SparkSession

from rankflow.days import FIRST_DAY, Days
from rankflow.models import (
    clicks,
    consensus,
    forecast,
    imputation,
    position_bias,
    recommender,
    segments,
    strength,
    uncertainty,
    uplift,
)
from rankflow.operators.filling import fill_ranks
from rankflow.operators.orders import compute_daily_units
from rankflow.plans.ranks import (
    load_collected_lists,
    merged_lists,
    merged_ranks,
    units_sold,
)
from rankflow.plans.scoreboard import compute_report_month_distances
from rankflow.sources.tables import Sources

# Days after the training period are held out for model evaluation.
PROPOSAL_TRAINING_DAYS = Days.between(FIRST_DAY, 20211110)
HELD_OUT_DAYS = Days.between(20211124, 20211130)


def walk_consensus_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a consensus ranking per day and title by a random walk towards higher-ranked SPUs."""
    return consensus.rank_by_random_walk(merged_lists(spark, data_dir))


def median_consensus_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the footrule-optimal consensus of the three rankings per day and title."""
    return consensus.rank_by_median(merged_lists(spark, data_dir))


def selling_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each SPU's selling strength from all daily sales rankings."""
    return strength.estimate_selling_strengths(units_sold(spark, data_dir))


def slot_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each slot's position bias on clicks, controlling for item attractiveness."""
    return position_bias.estimate_slot_biases(
        Sources.from_folder(spark, data_dir).app_actions
    )


def gap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a per-title confidence interval for how much closer the recommender is to sales."""
    return uncertainty.bootstrap_gap_intervals(
        compute_report_month_distances(spark, data_dir)
    )


def chance_of_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p-values for position-sales agreement against a random order, per day and title."""
    return uncertainty.compute_agreement_p_values(
        fill_ranks(load_collected_lists(spark, data_dir))
    )


def title_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster titles into four segments by their ranking distances over the report month."""
    return segments.segment_titles(
        compute_report_month_distances(spark, data_dir), segments=4
    )


def proposed_spus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new SPUs for each title, based on sales by title and SPU."""
    training_sources = Sources.from_folder(spark, data_dir).on(PROPOSAL_TRAINING_DAYS)
    return recommender.recommend_spus(compute_daily_units(training_sources), size=10)


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-ahead forecasts of units and sales ranks, with actuals, for each held-out day."""
    return forecast.forecast_units(merged_ranks(spark, data_dir), HELD_OUT_DAYS)


def click_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out impression with its predicted click probability and actual label."""
    labelled_impressions = clicks.label_impressions(
        Sources.from_folder(spark, data_dir).app_actions
    )
    return clicks.predict_clicks(
        labelled_impressions, first_test_hour=HELD_OUT_DAYS.first * 100
    )


def imputed_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three distances per day and title, imputing missing ranks with a model."""
    return imputation.compute_imputed_distances(merged_lists(spark, data_dir))


def reorder_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each title's uplift in units sold if its list used the recommender's order."""
    return uplift.estimate_reorder_uplift(Sources.from_folder(spark, data_dir))
