"""Forecasting daily volume per issue type."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions import utc
from deskpulse.sources.workspace import new_scratch_path, write_with_metrics

FIRST_FORECAST_DAY = date(2024, 3, 18)

# Spark's weighted percentiles require integer weights. They decay from this value on the latest day to a minimum of 1.
_FULL_WEIGHT = 10**6


def forecast_volume(
    facts: DataFrame,
    first_day: date,
    horizon_days: int = 14,
    half_life_days: float = 42,
) -> DataFrame:
    """Return forecast and actual volume over `horizon_days` UTC days for each issue type seen before `first_day`.

    The forecast is the total volume for that weekday times the issue type's share of it. Both are weighted medians, so
    past incidents are not projected forward. They cover every earlier week with at least one contact, and
    each day's weight decays exponentially with a half-life of `half_life_days`.
    """
    day = F.col("start_date")
    training_epoch_day = F.when(day < first_day, F.unix_date(day))
    daily_df, metrics = write_with_metrics(
        facts.dropna(subset=["start_time", "issue_type"])
        .groupBy("issue_type", utc.to_utc_date("start_time").alias("start_date"))
        .agg(F.count("*").alias("volume")),
        new_scratch_path(facts.sparkSession, "daily-volume"),
        earliest=F.zeroifnull(F.min(training_epoch_day)),
        latest=F.zeroifnull(F.max(training_epoch_day)),
        mondays=F.collect_set(training_epoch_day - F.weekday(day)),
    )
    known_types_df = daily_df.filter(day < first_day).select("issue_type").distinct()

    def build_zero_filled_volumes(epoch_days: list[int]) -> DataFrame:
        calendar_df = known_types_df.withColumn(
            "number", F.explode(F.lit(epoch_days).cast("array<int>"))
        )
        calendar_df = calendar_df.withColumn(
            "start_date", F.date_from_unix_date("number")
        )
        volumes_df = calendar_df.join(
            daily_df, ["issue_type", "start_date"], "left"
        ).fillna(0, "volume")
        return volumes_df.withColumn("weekday", F.weekday(day))

    def weighted_median(value: Column | str) -> Column:
        weight = (
            F.floor(
                _FULL_WEIGHT
                * F.pow(0.5, (metrics["latest"] - F.unix_date(day)) / half_life_days)
            )
            + 1
        )
        return F.percentile(value, 0.5, weight)

    first_epoch_day = (first_day - date(1970, 1, 1)).days
    active_week_days = (
        monday + weekday for monday in metrics["mondays"] for weekday in range(7)
    )
    history_df = build_zero_filled_volumes(
        [
            epoch_day
            for epoch_day in active_week_days
            if metrics["earliest"] <= epoch_day < first_epoch_day
        ]
    )
    # Safe to broadcast: at most seven rows.
    weekday_volumes_df = F.broadcast(
        history_df.groupBy(day, "weekday")
        .agg(F.sum("volume").alias("volume"))
        .groupBy("weekday")
        .agg(weighted_median("volume").alias("usual_volume"))
    )
    shares_df = (
        history_df.join(weekday_volumes_df, "weekday")
        .groupBy("issue_type")
        .agg(
            weighted_median(F.try_divide("volume", "usual_volume")).alias("share"),
            F.avg("volume").alias("mean_volume"),
        )
    )
    # Fall back to the mean: with less than a week of history, some weekdays have no median volume.
    forecast = F.coalesce(F.col("share") * F.col("usual_volume"), "mean_volume")
    return (
        build_zero_filled_volumes(
            list(range(first_epoch_day, first_epoch_day + horizon_days))
        )
        .join(shares_df, "issue_type")
        .join(weekday_volumes_df, "weekday", "left")
        .select("issue_type", day, "volume", forecast.alias("forecast_interactions"))
        .withColumnRenamed("volume", "actual_interactions")
    )


def forecast_issue_volume(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Return a two-week volume forecast per issue type, alongside the actuals."""
    return forecast_volume(
        Dataset(spark, data_dir).facts(up_to="issue_type"), first_day
    )
