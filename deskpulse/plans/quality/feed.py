"""Feed health checks: latency, throughput, outages, redeliveries and completeness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions import utc
from deskpulse.operators.cleaning import with_mandatory_ids
from deskpulse.operators.quantiles import compute_exact_percentiles, build_histogram
from deskpulse.operators.timeline import Timeline
from deskpulse.schemas import INTERACTIONS
from deskpulse.sources.workspace import materialize

_WAIT_THRESHOLDS_MINUTES = (
    1,
    5,
    15,
    60,
    2 * 60,
    6 * 60,
    24 * 60,
    7 * 24 * 60,
    30 * 24 * 60,
)


def compute_hourly_latency(feed: DataFrame) -> DataFrame:
    """Compute throughput, lag from end time to ingestion, and the running maximum end time per UTC ingestion hour.

    Deliveries are not deduplicated. The final window is unpartitioned but processes only one row per hour.
    """
    arrivals = feed.select(
        utc.truncate_to_hour("ingested_at").alias("hour_start"),
        F.unix_seconds("ingested_at").alias("second"),
        (F.unix_seconds("ingested_at") - F.unix_seconds("end_time")).alias("lag"),
        "end_time",
    )
    throughput = (
        arrivals.groupBy("hour_start", "second")
        .agg(F.count("*").alias("deliveries"), F.max("end_time").alias("end_time"))
        .groupBy("hour_start")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.max("deliveries").alias("peak_per_second"),
            F.max("end_time").alias("end_time"),
        )
    )
    lag_stats = compute_exact_percentiles(
        build_histogram(arrivals, ["hour_start"], "lag"),
        ["hour_start"],
        "lag",
        {"p95_lag_seconds": 95, "max_lag_seconds": 100},
        (F.sum(F.col("lag") * F.col("frequency")) / F.sum("frequency")).alias(
            "avg_lag_seconds"
        ),
    )
    return throughput.join(lag_stats, "hour_start", "left").select(
        "hour_start",
        "deliveries",
        "peak_per_second",
        "avg_lag_seconds",
        "p95_lag_seconds",
        "max_lag_seconds",
        F.max("end_time").over(Window.orderBy("hour_start")).alias("newest_end_time"),
    )


def detect_outages(
    feed: DataFrame, min_gap_minutes: int = 15, min_backlog: int = 10
) -> DataFrame:
    """Find consecutive clock minutes with no ingestion while interactions kept ending, which rules out idle periods.

    `held_back` counts deliveries whose interaction ended during the outage and that were ingested after it.
    `burst` counts deliveries ingested in the first minute after the outage.
    """

    def build_event(timestamp: Column, is_ingestion: bool) -> Column:
        minute = utc.floor_to(F.unix_seconds(timestamp), utc.MINUTE)
        return F.struct(minute.alias("minute"), F.lit(is_ingestion).alias("is_landing"))

    valid_end_time = F.when(
        F.col("end_time") <= F.col("ingested_at"), F.col("end_time")
    )
    minute_counts = materialize(
        feed.select(
            F.inline(
                F.array(
                    build_event(F.col("ingested_at"), True),
                    build_event(valid_end_time, False),
                )
            )
        )
        .dropna()
        .groupBy(F.lit("feed").alias("source"), "minute")
        .agg(
            F.count_if("is_landing").alias("landed"),
            F.count_if(~F.col("is_landing")).alias("ended"),
        ),
        "feed-minutes",
    )
    has_deliveries = F.col("landed") > 0
    return (
        Timeline.of(minute_counts, ["source"], ["minute"])
        .with_filled("since", F.when(has_deliveries, F.col("minute") + utc.MINUTE))
        .with_filled(
            "resumed",
            F.when(has_deliveries, F.struct("minute", "landed")),
            backward=True,
        )
        .rows.filter(~has_deliveries)
        .groupBy(
            F.timestamp_seconds("since").alias("silent_from"),
            F.timestamp_seconds("resumed.minute").alias("silent_until"),
            ((F.col("resumed.minute") - F.col("since")) / utc.MINUTE)
            .cast("long")
            .alias("silent_minutes"),
        )
        .agg(F.sum("ended").alias("held_back"), F.max("resumed.landed").alias("burst"))
        .filter(
            (F.col("silent_minutes") >= min_gap_minutes)
            & (F.col("held_back") >= min_backlog)
        )
    )


def summarize_redeliveries(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Count valid deliveries per UTC ingestion date and `kind`, and each column's changes from the previous version.

    `kind` is "first" (a new interaction), "closing" (supplies a missing end time), "retry" (no change) or
    "correction". An interaction's row in the cleaned `stored` table is ordered before all of its deliveries.
    """
    payload_columns = INTERACTIONS.names[1:]
    stored_versions = stored.join(
        feed.select("interaction_id").distinct(), "interaction_id", "semi"
    )
    versions = with_mandatory_ids(feed).unionByName(
        stored_versions, allowMissingColumns=True
    )
    history = Timeline.of(versions, ["interaction_id"], ["ingested_at", "delivery_id"])
    previous = F.col("before")
    kind = (
        F.when(previous.isNull(), "first")
        .when(previous["end_time"].isNull() & F.isnotnull("end_time"), "closing")
        .when(previous.eqNullSafe(F.struct(*payload_columns)), "retry")
        .otherwise("correction")
    )
    change_counts = [
        F.count_if(
            previous.isNotNull() & ~previous[name].eqNullSafe(F.col(name))
        ).alias(f"changed_{name}")
        for name in payload_columns
    ]
    return (
        history.with_previous("before", F.struct(*payload_columns))
        .rows.dropna(subset="delivery_id")
        .groupBy(
            utc.to_utc_date("ingested_at").alias("arrival_date"), kind.alias("kind")
        )
        .agg(F.count("*").alias("deliveries"), *change_counts)
    )


def compute_completeness_curve(
    feed: DataFrame,
    stored: DataFrame,
    thresholds_minutes: Sequence[int] = _WAIT_THRESHOLDS_MINUTES,
) -> DataFrame:
    """Compute the share of interactions ingested (`landed`) and `final` within each threshold after their end time.

    Final means that no retry or correction followed. The end time comes from the latest delivery, and
    interactions without one are excluded. `already_stored` interactions get a separate curve, which
    measures redelivery delay rather than reporting delay.
    """
    latest_end_time = F.max_by(
        "end_time", F.struct("ingested_at", "delivery_id")
    ).alias("ended")

    def build_curve_point(minutes: int) -> Column:
        shares = (
            F.avg(
                utc.is_within_seconds("ended", event, minutes * utc.MINUTE).cast("int")
            ).alias(f"share_{event}")
            for event in ("landed", "final")
        )
        return F.struct(
            F.lit(minutes).alias("wait_minutes"),
            F.count("*").alias("num_interactions"),
            *shares,
        )

    return (
        with_mandatory_ids(feed)
        .groupBy("interaction_id")
        .agg(
            latest_end_time,
            F.min("ingested_at").alias("landed"),
            F.max("ingested_at").alias("final"),
        )
        .dropna(subset="ended")
        .join(
            stored.select("interaction_id", F.lit(True).alias("is_stored")),
            "interaction_id",
            "left",
        )
        .groupBy(F.isnotnull("is_stored").alias("already_stored"))
        .agg(F.array(*map(build_curve_point, thresholds_minutes)).alias("curve"))
        .select("already_stored", F.inline("curve"))
    )


def feed_latency_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed latency, freshness and throughput per hour."""
    return compute_hourly_latency(Dataset(spark, data_dir).feed())


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods when ingestion stopped while interactions continued, leaving the live dashboards stale."""
    return detect_outages(Dataset(spark, data_dir).feed())


def feed_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of retries, closings and corrections in the feed, and which columns changed."""
    dataset = Dataset(spark, data_dir)
    return summarize_redeliveries(dataset.feed(), dataset.interactions())


def feed_settling_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of interactions ingested and final by wait time, to show when live metrics become reliable."""
    dataset = Dataset(spark, data_dir)
    return compute_completeness_curve(dataset.feed(), dataset.facts(up_to="agent_id"))
