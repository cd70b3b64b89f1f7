"""Totals per agent and per team."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.measures import aggregate_facts
from deskpulse.operators.enrichment import select_agent_teams


def agent_totals(facts: DataFrame, weight: str | None = None) -> DataFrame:
    return facts.groupBy("agent_id").agg(*aggregate_facts(weight))


def count_by_agent(facts: DataFrame) -> DataFrame:
    return facts.groupBy("agent_id").agg(F.count("*").alias("num_interactions"))


def sum_by_team(per_agent: DataFrame, agents: DataFrame, *grain: str) -> DataFrame:
    """Roll up totals per agent and `grain` to team level. Unknown agents are grouped under a null team.

    Joining the roster after aggregating per agent avoids join skew from high-volume agents.
    """
    sum_aggs = [
        F.sum(name).alias(name)
        for name in per_agent.columns
        if name not in ("agent_id", *grain)
    ]
    return (
        per_agent.join(select_agent_teams(agents), "agent_id", "left")
        .groupBy("team", *grain)
        .agg(*sum_aggs)
    )


def compute_team_totals(
    facts: DataFrame, agents: DataFrame, weight: str | None = None
) -> DataFrame:
    return sum_by_team(agent_totals(facts, weight), agents)
