"""Customer reports: contact history, most frequent customers, and distinct customers per team."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions import measures, utc
from deskpulse.operators.enrichment import with_team
from deskpulse.session import SHUFFLE_PARTITIONS
from deskpulse.sources.tables import write_table
from deskpulse.sources.workspace import new_scratch_path

# 2^14 registers take about 8 KB and give a standard error of 0.8%.
_HLL_PRECISION = 14

# A frequent-items sketch with m counters overestimates a count by at most (this factor / m) * total rows.
_SKETCH_ERROR_FACTOR = 4


def compute_customer_metrics(facts: DataFrame) -> DataFrame:
    """Compute metrics per customer, including distinct agents, first and last contact, and most common issue.

    Grouping sets pre-aggregate each customer by agent and by issue type in a single pass. This spreads
    high-volume customers over many groups and avoids collecting their agents or issues in memory.
    """
    by_agent = ["customer_id", "agent_id"]
    by_issue = ["customer_id", "issue_type"]
    partial_aggregates = (
        facts.dropna(subset="customer_id")
        .groupingSets([by_agent, by_issue], "customer_id", "agent_id", "issue_type")
        .agg(
            (F.grouping("agent_id") == 0).alias("is_agent"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
            *measures.aggregate_facts(),
        )
    )
    issue_sort_key = F.struct(-F.col("num_interactions"), "issue_type")
    history_columns = ["num_agents", "first_start", "last_start", "main_issue"]
    return (
        partial_aggregates.groupBy("customer_id")
        .agg(
            *(
                F.sum(F.when(F.col("is_agent"), F.col(name))).alias(name)
                for name in measures.TOTALS.names
            ),
            F.count_if("is_agent").alias("num_agents"),
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.min(F.when(F.col("issue_type").isNotNull(), issue_sort_key))[
                "issue_type"
            ].alias("main_issue"),
        )
        .select("customer_id", *measures.summary_metrics(), *history_columns)
    )


def find_frequent_customers(facts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every customer with at least `min_share` of all contacts, and none below half of that.

    Counts come from fixed-size frequent-items sketches, which avoids a shuffle by customer. They
    overestimate by at most `min_share / 2` of all contacts and never underestimate. Sketches are merged
    in two stages so that no single task has to merge every partition's sketch.
    """
    num_counters = math.ceil(_SKETCH_ERROR_FACTOR / (min_share / 2))
    top_k = math.ceil(2 / min_share)
    num_merge_groups = math.isqrt(int(facts.sparkSession.conf.get(SHUFFLE_PARTITIONS)))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("customer_id"), F.lit(num_counters)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    most_frequent = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(top_k)
    )
    return (
        facts.dropna(subset="customer_id")
        .withColumn("merger", F.spark_partition_id() % num_merge_groups)
        .groupBy("merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("contacts"))
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("contacts").alias("all_interactions"))
        .select(F.inline(most_frequent), "all_interactions")
        .toDF("customer_id", "approx_interactions", "all_interactions")
        .filter(F.col("approx_interactions") / F.col("all_interactions") >= min_share)
    )


def build_weekly_reach_sketches(facts: DataFrame, agents: DataFrame) -> DataFrame:
    """Return the interaction count and a HyperLogLog sketch of `customers` per team and UTC week."""
    # The sketch ignores empty strings, so ids are hashed first.
    customer_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_PRECISION)
    return (
        with_team(facts.dropna(subset=["customer_id", "start_time"]), agents)
        .groupBy("team", utc.truncate_to_week("start_time").alias("week_start"))
        .agg(F.count("*").alias("num_interactions"), customer_sketch.alias("customers"))
    )


def estimate_reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per team and week, and per team across all weeks (null `week_start`)."""
    return sketches.groupingSets(
        [["team", "week_start"], ["team"]], "team", "week_start"
    ).agg(
        F.sum("num_interactions").alias("num_interactions"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report metrics, contact history and the most common issue per customer."""
    return compute_customer_metrics(Dataset(spark, data_dir).facts())


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers that account for at least 0.1% of all contacts, with estimated counts."""
    return find_frequent_customers(Dataset(spark, data_dir).facts(up_to="customer_id"))


def approx_customer_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write weekly customer sketches per team and estimate distinct customers from the stored sketches."""
    dataset = Dataset(spark, data_dir)
    sketches = build_weekly_reach_sketches(
        dataset.facts(up_to="start_time"), dataset.agents()
    )
    output_path = output_dir or new_scratch_path(spark, "reach")
    return estimate_reach_from_sketches(
        write_table(sketches, f"{output_path}/customer_sketches")
    )
