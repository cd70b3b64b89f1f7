"""Distribution drift between incoming data and the historical data used for baselines and models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions import measures, utc
from deskpulse.operators.cleaning import get_latest_deliveries
from deskpulse.sources.workspace import new_scratch_path, write_with_metrics

_OPTIONAL_COLUMNS = ("customer_id", "start_time", "end_time", "issue_type")
_DURATION_BANDS_MINUTES = (0, 2, 5, 10, 20, 60)


def compute_distribution_drift(baseline: DataFrame, recent: DataFrame) -> DataFrame:
    """Compute each feature's drift from `baseline` to `recent`, and the value whose share increased most.

    `shifted_share` is the total variation distance: the share of recent facts that would have to
    change value for the distributions to match. Returns no rows if either input is empty.
    """
    features = _drift_features()
    feature_columns = [
        expr.cast("string").alias(name) for name, expr in features.items()
    ]
    counts, totals = write_with_metrics(
        baseline.select(F.lit(False).alias("is_recent"), *feature_columns)
        .union(recent.select(F.lit(True), *feature_columns))
        .unpivot("is_recent", list(features), "aspect", "value")
        .groupBy("aspect", "value")
        .agg(
            F.count_if(~F.col("is_recent")).alias("before"),
            F.count_if("is_recent").alias("now"),
        ),
        new_scratch_path(baseline.sparkSession, "drift"),
        before=F.zeroifnull(F.sum("before")),
        now=F.zeroifnull(F.sum("now")),
    )
    shares = {
        f"share_{side}": F.try_divide(side, F.lit(total // len(features)))
        for side, total in totals.items()
    }
    share_decrease = F.col("share_before") - F.col("share_now")
    largest_increase = F.min(
        F.struct(share_decrease, F.col("value").alias("rising_value"), *shares)
    )
    return (
        counts.withColumns(shares)
        .filter(share_decrease.isNotNull())
        .groupBy("aspect")
        .agg(
            (F.sum(F.abs(share_decrease)) / 2).alias("shifted_share"),
            largest_increase.alias("rising"),
        )
        .select(
            "aspect",
            "shifted_share",
            "rising.rising_value",
            "rising.share_before",
            "rising.share_now",
        )
    )


def _drift_features() -> dict[str, Column]:
    minutes = measures.to_minutes(F.col("duration_seconds"))
    bands = [
        F.when(minutes <= limit, f"up to {limit} min")
        for limit in _DURATION_BANDS_MINUTES
    ]
    return {
        "issue_type": F.col("issue_type"),
        "resolution_status": measures.resolution_status(F.col("resolved")),
        "duration": F.coalesce(*bands, F.when(minutes.isNotNull(), "longer")),
        "hour_of_day": utc.hour_of_day("start_time"),
        "missing_columns": F.concat_ws(
            ",", *(F.when(F.isnull(name), name) for name in _OPTIONAL_COLUMNS)
        ),
    }


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's drift from stored interactions in issue type, resolution, duration, hour and null columns."""
    dataset = Dataset(spark, data_dir)
    return compute_distribution_drift(
        dataset.facts(), measures.with_measures(get_latest_deliveries(dataset.feed()))
    )
