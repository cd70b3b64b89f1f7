"""Week-over-week changes in each team's resolution rate and headcount."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions import utc
from deskpulse.operators.enrichment import with_team
from deskpulse.plans.agents.roster import build_team_periods


def decompose_rate_changes(facts: DataFrame, agents: DataFrame) -> DataFrame:
    """Decompose the change in each team's resolution rate from the previous UTC week into two additive effects.

    `mix_effect` is the change due to the shift in issue mix alone, holding each issue type at its
    mean rate over the two weeks (Kitagawa decomposition). `handling_effect` is the remainder.
    An issue type that occurs in only one of the weeks is attributed to the mix effect.
    """
    weekly_counts = (
        with_team(facts.dropna(subset="start_time"), agents)
        .groupBy("team", utc.truncate_to_week("start_time").alias("week"), "issue_type")
        .agg(F.count("*").alias("handled"), F.count_if("resolved").alias("solved"))
    )

    def sum_for_week(is_previous: bool, name: str) -> Column:
        return F.sum(F.when(F.col("is_previous") == is_previous, F.col(name)))

    def compute_weighted_rate(weight_column: str) -> Column:
        return F.sum(F.col(weight_column) * F.col("mean_rate")) / F.sum(weight_column)

    # Emit each row twice: once for its own week and once as the baseline for the following week.
    paired_weeks = (
        weekly_counts.withColumn("is_previous", F.explode(F.lit([False, True])))
        .groupBy(
            "team",
            F.date_add("week", 7 * F.col("is_previous").cast("int")).alias(
                "week_start"
            ),
            "issue_type",
        )
        .agg(
            sum_for_week(False, "handled").alias("handled"),
            sum_for_week(False, "solved").alias("solved"),
            sum_for_week(True, "handled").alias("handled_before"),
            sum_for_week(True, "solved").alias("solved_before"),
            F.avg(F.col("solved") / F.col("handled")).alias("mean_rate"),
        )
    )
    rate = F.sum("solved") / F.sum("handled")
    return (
        paired_weeks.groupBy("team", "week_start")
        .agg(
            F.sum("handled").alias("num_interactions"),
            rate.alias("resolution_rate"),
            (rate - F.sum("solved_before") / F.sum("handled_before")).alias(
                "rate_change"
            ),
            (
                compute_weighted_rate("handled")
                - compute_weighted_rate("handled_before")
            ).alias("mix_effect"),
        )
        .dropna(subset="rate_change")
        .withColumn("handling_effect", F.col("rate_change") - F.col("mix_effect"))
    )


def compute_weekly_headcount(periods: DataFrame) -> DataFrame:
    """Compute moves in, moves out and closing headcount per team and UTC week from `build_team_periods` output.

    Every team has a row for each week between the first and last move across all teams. The row with a null
    `week_start` holds the team's initial headcount before any update, which is not counted as a move.
    """
    arrivals = periods.select(
        "team",
        utc.truncate_to_week("valid_from").alias("week_start"),
        F.lit(1).alias("change"),
    )
    departures = periods.dropna(subset="valid_to").select(
        "team", utc.truncate_to_week("valid_to"), F.lit(-1)
    )
    weeks = arrivals.agg(
        F.sequence(
            F.min(F.unix_date("week_start")), F.max(F.unix_date("week_start")), F.lit(7)
        )
    )
    date_spine = (
        periods.select("team")
        .distinct()
        .withColumn(
            "day",
            F.explode(
                F.array_prepend(
                    F.coalesce(weeks.scalar(), F.array()), F.lit(None).cast("int")
                )
            ),
        )
        .select("team", F.date_from_unix_date("day"), F.lit(0))
    )
    cumulative_window = Window.partitionBy("team").orderBy(
        F.asc_nulls_first("week_start")
    )
    return (
        arrivals.union(departures)
        .union(date_spine)
        .groupBy("team", "week_start")
        .agg(
            F.count_if(F.expr("change = 1 AND week_start IS NOT NULL")).alias(
                "moved_in"
            ),
            F.count_if(F.col("change") == -1).alias("moved_out"),
            F.sum("change").alias("headcount"),
        )
        .withColumn("headcount", F.sum("headcount").over(cumulative_window))
    )


def team_rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's weekly change in resolution rate, split into handling and issue mix effects."""
    dataset = Dataset(spark, data_dir)
    return decompose_rate_changes(dataset.facts(), dataset.agents())


def team_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's weekly headcount and the number of agents who moved in and out."""
    dataset = Dataset(spark, data_dir)
    return compute_weekly_headcount(
        build_team_periods(dataset.agents(), dataset.agent_updates())
    )
