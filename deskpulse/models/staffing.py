"""Staffing requirements per team, based on the Erlang C queueing model.

The model assumes Poisson arrivals, no abandonment, and that each contact occupies one agent.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions import utc
from deskpulse.functions.labels import AUTOMATED_AGENTS, is_automated
from deskpulse.operators.enrichment import with_team
from deskpulse.operators.spans import get_valid_spans
from deskpulse.sources.workspace import materialize

SLOT_SECONDS = 30 * utc.MINUTE

# The number of busy agents stays within this many standard deviations of the load, to floating-point precision.
_DEVIATIONS = 9


def compute_average_demand(facts: DataFrame, agents: DataFrame) -> DataFrame:
    """Compute the mean contact arrivals and mean handling time per team, weekday and UTC half-hour slot.

    Means cover all days on which any team had a contact, so a team's days without contacts count as 0.
    """
    minute_of_day = (
        F.pmod(utc.floor_to(F.col("span_start"), SLOT_SECONDS), F.lit(utc.DAY))
        / utc.MINUTE
    )
    slots_df = materialize(
        with_team(get_valid_spans(facts), agents)
        .groupBy(
            "team",
            utc.to_utc_date("start_time").alias("day"),
            utc.iso_weekday("start_time").alias("iso_weekday"),
            minute_of_day.cast("int").alias("minute_of_day"),
        )
        .agg(
            F.count("*").alias("contacts"), F.sum("duration_seconds").alias("seconds")
        ),
        "slots",
    )
    # Safe to broadcast: at most seven rows.
    active_days_df = F.broadcast(
        slots_df.groupBy("iso_weekday").agg(F.count_distinct("day").alias("days"))
    )
    return (
        slots_df.join(active_days_df, "iso_weekday")
        .groupBy("team", "iso_weekday", "minute_of_day")
        .agg(
            (F.sum("contacts") / F.max("days")).alias("usual_contacts"),
            (F.sum("seconds") / F.sum("contacts")).alias("handling_seconds"),
        )
    )


def with_agents_needed(
    demand_df: DataFrame, answered_share: float = 0.8, within_seconds: float = 20
) -> DataFrame:
    """Add the minimum agents needed to answer `answered_share` of contacts `within_seconds`, and their service level."""
    if not 0 < answered_share < 1:
        raise ValueError("answered_share must lie between 0 and 1")
    load = F.col("usual_contacts") * F.col("handling_seconds") / SLOT_SECONDS
    staffing = _min_agents_required(
        F.col("load_erlangs"),
        within_seconds / F.col("handling_seconds"),
        answered_share,
    )
    return (
        demand_df.withColumn("load_erlangs", load)
        .select("*", F.inline(F.array(staffing)))
        .drop("inverse_blocking")
    )


def _min_agents_required(
    load: Column, target_wait: Column, answered_share: float
) -> Column:
    """Find the minimum agent count with the inverse Erlang B recurrence. `target_wait` is in mean handling times.

    The recurrence is insensitive to its initial value, so it starts just below the load. The number of
    iterations then grows only with the square root of the load.
    """

    def build_state(
        n_agents: Column, inverse_blocking: Column, service_level: Column
    ) -> Column:
        return F.struct(
            n_agents.alias("agents_needed"),
            inverse_blocking.alias("inverse_blocking"),
            service_level.alias("service_level"),
        )

    def add_agent(acc: Column, n_agents: Column) -> Column:
        inverse_blocking = 1 + acc["inverse_blocking"] * n_agents / load
        spare_capacity = n_agents - load
        wait_probability = n_agents / (inverse_blocking * spare_capacity + load)
        service_level = F.when(
            spare_capacity > 0,
            1 - wait_probability * F.exp(-spare_capacity * target_wait),
        ).otherwise(0.0)
        meets_target = acc["service_level"] >= answered_share
        return F.when(meets_target, acc).otherwise(
            build_state(n_agents, inverse_blocking, service_level)
        )

    search_margin = _DEVIATIONS * (F.sqrt(load) + 1)
    lower_bound = F.greatest(F.floor(load - search_margin), F.lit(0))
    candidates = F.sequence(lower_bound + 1, F.ceil(load + search_margin))
    return F.aggregate(
        candidates, build_state(lower_bound, F.lit(1.0), F.lit(0.0)), add_agent
    )


def staffing_plan(
    spark: SparkSession,
    data_dir: str,
    automated_agents: Collection[str] = AUTOMATED_AGENTS,
) -> DataFrame:
    """Return the agents needed per team and half-hour slot of the week to answer 80% of contacts within 20 seconds.

    Contacts handled by automated agents need no staff and are excluded from demand.
    """
    dataset = Dataset(spark, data_dir)
    human_handled_df = dataset.facts(up_to="end_time").filter(
        ~is_automated(automated_agents)
    )
    return with_agents_needed(
        compute_average_demand(human_handled_df, dataset.agents())
    )
