"""Referential integrity checks across interactions, agents and supervisors, and the effect of violations on totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions.labels import has_mandatory_ids, normalise_label
from deskpulse.operators.cleaning import build_interaction_facts
from deskpulse.operators.enrichment import select_agent_teams
from deskpulse.operators.totals import count_by_agent, sum_by_team


def compute_supervisor_fanout(
    facts: DataFrame, agents: DataFrame, supervisors: DataFrame
) -> DataFrame:
    """Count each supervised team's supervisors and the `extra_rows` that join fan-out adds to the enriched table."""
    team_counts = sum_by_team(count_by_agent(facts), agents)
    interaction_count = F.zeroifnull("num_interactions")
    return (
        _count_supervisors(supervisors)
        .join(team_counts, "team", "left")
        .select(
            "team",
            "supervisor_count",
            (F.col("supervisor_count") == 1).alias("one_supervisor"),
            interaction_count.alias("num_interactions"),
            (interaction_count * (F.col("supervisor_count") - 1)).alias("extra_rows"),
        )
    )


def broken_links(
    facts: DataFrame, agents: DataFrame, supervisors: DataFrame
) -> DataFrame:
    """Find unknown agents, agents without a team and teams without a supervisor, with affected interaction counts."""
    unsupervised_label = "team_without_supervisor"
    problem = (
        F.when(F.col("listed").isNull(), "unknown_agent")
        .when(F.col("team").isNull(), "agent_without_team")
        .otherwise(unsupervised_label)
    )
    # Label every team as unsupervised, then remove those that have a supervisor with an anti join.
    candidates = (
        count_by_agent(facts)
        .join(
            select_agent_teams(agents).withColumn("listed", F.lit(True)),
            "agent_id",
            "full",
        )
        .groupBy(
            problem.alias("problem"), F.coalesce("team", "agent_id").alias("key_value")
        )
        .agg(F.zeroifnull(F.sum("num_interactions")).alias("num_interactions"))
    )
    supervised_teams = supervisors.select(
        F.lit(unsupervised_label).alias("problem"), F.col("team").alias("key_value")
    )
    return candidates.join(supervised_teams, ["problem", "key_value"], "left_anti")


def find_mistyped_agent_ids(facts: DataFrame, agents: DataFrame) -> DataFrame:
    """Find unknown agent ids that match exactly one roster id ignoring case and padding, with that agent's team."""
    normalised_id = normalise_label("agent_id").alias("plain_id")
    unambiguous_agents = (
        select_agent_teams(agents)
        .groupBy(normalised_id)
        .agg(
            F.count("*").alias("listed"),
            F.min("agent_id").alias("listed_agent_id"),
            F.min("team").alias("team"),
        )
        .filter("listed = 1 AND plain_id != ''")
    )
    return (
        count_by_agent(facts)
        .select("*", normalised_id)
        .join(unambiguous_agents, "plain_id")
        .filter(F.col("agent_id") != F.col("listed_agent_id"))
        .select("agent_id", "listed_agent_id", "team", "num_interactions")
    )


def row_count_ledger(
    raw_interactions: DataFrame, agents: DataFrame, supervisors: DataFrame
) -> DataFrame:
    """Return one row reconciling raw interaction counts across cleaning, enrichment and the supervisor report.

    Join output sizes are computed by multiplying per-team counts, without materializing the joined rows.
    """
    raw_counts = raw_interactions.agg(
        F.count("*").alias("raw_rows"),
        F.count_if(~has_mandatory_ids()).alias("missing_id_rows"),
    )
    interaction_count = F.col("num_interactions")
    team_counts = (
        sum_by_team(
            count_by_agent(build_interaction_facts(raw_interactions, up_to="agent_id")),
            agents,
        )
        .join(_count_supervisors(supervisors), "team", "left")
        .select(
            interaction_count.alias("clean_rows"),
            F.when(F.isnull("supervisor_count"), interaction_count).alias(
                "unsupervised_rows"
            ),
            (interaction_count * F.coalesce("supervisor_count", F.lit(1))).alias(
                "enriched_rows"
            ),
            (interaction_count * F.col("supervisors_with_id")).alias("report_rows"),
        )
    )
    counts = raw_counts.unionByName(team_counts, allowMissingColumns=True)
    duplicate_count = F.col("raw_rows") - F.col("missing_id_rows") - F.col("clean_rows")
    return counts.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in counts.columns)
    ).select(
        *raw_counts.columns, duplicate_count.alias("repeat_rows"), *team_counts.columns
    )


def _count_supervisors(supervisors: DataFrame) -> DataFrame:
    return (
        supervisors.dropna(subset="team")
        .groupBy("team")
        .agg(
            F.count("*").alias("supervisor_count"),
            F.count("supervisor_id").alias("supervisors_with_id"),
        )
    )


def check_team_supervisors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each supervised team has exactly one supervisor, and the rows added by join fan-out."""
    dataset = Dataset(spark, data_dir)
    return compute_supervisor_fanout(
        dataset.facts(up_to="agent_id"), dataset.agents(), dataset.supervisors()
    )


def check_broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report agent ids and teams with missing or unmatched references."""
    dataset = Dataset(spark, data_dir)
    return broken_links(
        dataset.facts(up_to="agent_id"), dataset.agents(), dataset.supervisors()
    )


def suggest_agent_id_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a roster id for each mistyped agent id, with the number of interactions missing from its team."""
    dataset = Dataset(spark, data_dir)
    return find_mistyped_agent_ids(dataset.facts(up_to="agent_id"), dataset.agents())


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts at each pipeline stage to explain discrepancies between totals."""
    dataset = Dataset(spark, data_dir)
    return row_count_ledger(
        dataset.raw("interactions"), dataset.agents(), dataset.supervisors()
    )
