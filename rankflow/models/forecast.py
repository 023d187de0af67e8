"""Forecast next-day units and sales ranks from historical sales, positions and grades."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankflow.days import Days
from rankflow.functions.calendar import DAYS_PER_WEEK, add_days, day_number
from rankflow.models.linear import fit_linear
from rankflow.operators.groups import Groups
from rankflow.operators.keys import ENTRY_KEYS, LIST_KEYS
from rankflow.runtime import checkpoint_with_metric

_LONG_WINDOW_DAYS = 4 * DAYS_PER_WEEK


def forecast_units(merged: DataFrame, days: Days) -> DataFrame:
    """For each day in ``days``, predict units for every SPU that sold in the preceding week.

    A linear model is trained on all days before the first forecast day, falling back to the weekly
    mean if there is no training data. Predictions use no data from the forecast day or later, so
    they can be evaluated against ``actual_units`` without leakage.
    """
    history = _build_sales_history_features(
        merged.where(F.col("imp_date") <= days.last)
    )
    history, first_day = checkpoint_with_metric(
        history, F.min(day_number(F.col("imp_date")))
    )
    days_observed = day_number(F.col("imp_date")) - (first_day or 0) + 1
    # Normalize by days observed so that early rows with partial windows are comparable to the rest.
    week_days = F.least(days_observed, F.lit(DAYS_PER_WEEK))
    features = [
        F.col("week_units") / week_days,
        # Exclude the peak day so that a bulk order doesn't skew the weekly mean.
        (F.col("week_units") - F.col("best_day_units"))
        / F.greatest(week_days - 1, F.lit(1)),
        F.col("week_sale_days") / week_days,
        F.col("long_run_sale_days") / F.least(days_observed, F.lit(_LONG_WINDOW_DAYS)),
        F.col("last_prominence"),
        F.col("week_prominence") / week_days,
        F.col("week_preference") / week_days,
        1 / week_days,
    ]
    train_df = history.where(F.col("imp_date") < days.first)
    weekly_mean = F.col("week_units") / DAYS_PER_WEEK
    prediction = F.greatest(
        fit_linear(train_df, features, "actual_units", weekly_mean), F.lit(0.0)
    )
    predictions = history.where(days.covers("imp_date")).select(
        *ENTRY_KEYS, "actual_units", prediction.alias("predicted_units")
    )
    order_by = [F.col("predicted_units").desc(), "spu"]
    return (
        Groups.of_stored(predictions, LIST_KEYS)
        .numbered("predicted_rank", order_by)
        .rows
    )


def _build_sales_history_features(merged: DataFrame) -> DataFrame:
    """Build rolling features for each SPU, title and day with a sale in the preceding week."""
    has_sale = F.col("r2_product_num").isNotNull()

    def sum_same_day(value: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("age") == 0, value)))

    day_offsets = F.sequence(F.lit(0), F.when(has_sale, DAYS_PER_WEEK).otherwise(0))
    daily_metrics = (
        merged.repartition("cid_title", "spu")
        .withColumn("age", F.explode(day_offsets))
        .groupBy(
            add_days(F.col("imp_date"), F.col("age")).alias("imp_date"),
            "cid_title",
            "spu",
        )
        .agg(
            sum_same_day(F.col("units")).alias("actual_units"),
            sum_same_day(has_sale.cast("int")).alias("sold"),
            sum_same_day(1 / F.col("r1_operation")).alias("prominence"),
            sum_same_day(1 / F.col("r3_recommendation")).alias("preference"),
        )
    )
    day_window = Window.partitionBy("cid_title", "spu").orderBy("day")
    week_window = day_window.rangeBetween(-DAYS_PER_WEEK, -1)
    history = daily_metrics.withColumn("day", day_number(F.col("imp_date"))).select(
        *ENTRY_KEYS,
        "actual_units",
        F.sum("actual_units").over(week_window).alias("week_units"),
        F.max("actual_units").over(week_window).alias("best_day_units"),
        F.sum("sold").over(week_window).alias("week_sale_days"),
        F.sum("sold")
        .over(day_window.rangeBetween(-_LONG_WINDOW_DAYS, -1))
        .alias("long_run_sale_days"),
        F.sum("prominence")
        .over(day_window.rangeBetween(-1, -1))
        .alias("last_prominence"),
        F.sum("prominence").over(week_window).alias("week_prominence"),
        F.sum("preference").over(week_window).alias("week_preference"),
    )
    return history.where(F.col("week_sale_days") > 0)
