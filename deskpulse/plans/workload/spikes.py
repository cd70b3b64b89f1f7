"""Detection of daily volume spikes per issue type, such as those caused by outages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions import measures, utc
from deskpulse.sources.workspace import materialize


def volume_spikes(
    facts: DataFrame, weeks: int = 3, factor: int = 2, margin: int = 5
) -> DataFrame:
    """Return issue types and UTC days with at least `factor` * baseline + `margin` interactions.

    The baseline is the mean count for the same weekday over the preceding `weeks` weeks, with missing
    days counted as 0. Days without a full lookback period are excluded.
    """
    daily_totals = materialize(
        facts.dropna(subset=["start_time", "issue_type"])
        .groupBy("issue_type", utc.to_utc_date("start_time").alias("start_date"))
        .agg(*measures.aggregate_facts()),
        "daily-issues",
    )
    weekday_window = Window.partitionBy("issue_type", F.weekday("start_date")).orderBy(
        F.unix_date("start_date")
    )
    lookback_window = weekday_window.rangeBetween(-7 * weeks, -7)
    first_day = daily_totals.agg(F.min("start_date")).scalar()
    lookback_total = F.col("earlier")
    return (
        daily_totals.withColumn(
            "earlier", F.zeroifnull(F.sum("num_interactions").over(lookback_window))
        )
        .filter(F.datediff("start_date", first_day) >= 7 * weeks)
        .filter((F.col("num_interactions") - margin) * weeks >= lookback_total * factor)
        .select(
            "issue_type",
            "start_date",
            "num_interactions",
            measures.resolution_rate(),
            (lookback_total / weeks).alias("baseline"),
        )
    )


def issue_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days when an issue type's volume spiked relative to the same weekday in previous weeks."""
    return volume_spikes(Dataset(spark, data_dir).facts())
