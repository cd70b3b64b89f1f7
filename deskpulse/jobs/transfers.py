"""Apply roster updates to tables partitioned by team, rewriting only the affected partitions.

Out-of-order and replayed updates are safe: the last applied update is tracked, and only a later one overwrites it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions.changes import change_type
from deskpulse.operators.cleaning import get_latest_updates
from deskpulse.operators.enrichment import with_team
from deskpulse.operators.joins import join_dimension
from deskpulse.schemas import (
    AGENT_UPDATES,
    AGENTS,
    LONG,
    TEAM_INTERACTIONS,
    TIMESTAMP,
    build_schema,
)
from deskpulse.sources.split import TeamPartitionedTable
from deskpulse.sources.versioned import SnapshotTable
from deskpulse.sources.workspace import materialize, new_scratch_path

_UPDATE_ORDER = build_schema(valid_from=TIMESTAMP, update_id=LONG)


class StoredRoster:
    """Clean agents stored under `folder`. Each row tracks its `original` values and its last applied `update`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = TeamPartitionedTable(
            spark,
            f"{folder}/roster",
            build_schema(AGENTS, original=AGENTS, update=_UPDATE_ORDER),
        )

    def create(self, agents: DataFrame) -> None:
        """Initialise the table with the clean agents, unless an earlier run already has."""
        history_columns = {
            "original": F.struct(*AGENTS.names),
            "update": F.lit(None).cast(_UPDATE_ORDER),
        }
        self.table.replace(0, agents.withColumns(history_columns))

    def merge(self, updates: DataFrame) -> None:
        """Upsert each agent's latest update, skipping any that is not newer than the stored row."""
        existing = self.table.read().select(
            "agent_id", F.struct("team", "original", "update").alias("stored")
        )
        upserts = materialize(
            get_latest_updates(updates)
            .join(existing, "agent_id", "left")
            .select(
                *AGENTS.names,
                "stored.original",
                F.struct(*_UPDATE_ORDER.names).alias("update"),
                "stored",
            )
            .filter("stored.update IS NULL OR stored.update < update"),
            "updated-agents",
        )
        teams = self.table.parts_of(
            upserts.select("team").union(
                upserts.filter("stored IS NOT NULL").select("stored.team")
            )
        )
        unchanged = self.table.read(teams).join(upserts, "agent_id", "left_anti")
        self.table.replace(
            self.table.latest() + 1,
            unchanged.unionByName(upserts.drop("stored")),
            teams,
        )

    def read(self) -> DataFrame:
        change_type_col = change_type(F.col("original"), F.struct(*AGENTS.names))
        return self.table.read().select(
            *AGENTS.names, change_type_col.alias("change_type")
        )


class TeamInteractions:
    """Interactions partitioned by agent team, plus each updated agent's latest update, stored under `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = TeamPartitionedTable(
            spark, f"{folder}/interactions_by_team", TEAM_INTERACTIONS
        )
        self._updates = SnapshotTable(spark, f"{folder}/latest_updates", AGENT_UPDATES)

    def create(self, interactions: DataFrame) -> None:
        """Initialise the table with the clean interactions and their `team`, unless an earlier run already has."""
        self.table.replace(0, interactions)

    def move(self, updates: DataFrame) -> DataFrame:
        """Reassign interactions to their agent's latest known team, and return movement counts per team."""
        self._updates.replace(
            self._updates.latest() + 1,
            get_latest_updates(self._updates.read().unionByName(updates)),
        )
        assignments = self._updates.read().select(
            "agent_id", F.struct("team").alias("assigned")
        )
        new_team = F.when(F.isnull("assigned"), F.col("team")).otherwise(
            F.col("assigned.team")
        )
        team_flows = materialize(
            self.table.read()
            .groupBy("agent_id", "team")
            .count()
            .join(assignments, "agent_id", "left")
            .groupBy("team", new_team.alias("new_team"))
            .agg(F.sum("count").alias("rows"))
            .withColumn(
                "moved",
                F.when(F.col("team").eqNullSafe(F.col("new_team")), 0).otherwise(
                    F.col("rows")
                ),
            ),
            "team-flows",
        )
        teams = self.table.parts_of(
            team_flows.filter("moved > 0").selectExpr(
                "explode(array(team, new_team)) AS team"
            )
        )
        reassigned = join_dimension(
            self.table.read(teams), assignments, ["agent_id"]
        ).withColumn("team", new_team)
        self.table.replace(self.table.latest() + 1, reassigned, teams)

        outgoing = team_flows.select("team", "rows", "moved").toDF(
            "team", "rows_before", "moved_out"
        )
        incoming = team_flows.select("new_team", "moved", "rows").toDF(
            "team", "moved_in", "rows_after"
        )
        movement = outgoing.unionByName(incoming, allowMissingColumns=True)
        return movement.groupBy("team").agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in movement.columns[1:])
        )


def upsert_agents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean agents partitioned by team, upsert the roster updates and return the merged roster."""
    dataset = Dataset(spark, data_dir)
    roster = StoredRoster(spark, output_dir or new_scratch_path(spark, "transfers"))
    roster.create(dataset.agents())
    roster.merge(dataset.agent_updates())
    return roster.read()


def reassign_moved_agents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the interactions partitioned by team, reassign those of transferred agents and return movement counts."""
    dataset = Dataset(spark, data_dir)
    interactions = TeamInteractions(
        spark, output_dir or new_scratch_path(spark, "transfers")
    )
    interactions.create(with_team(dataset.interactions(), dataset.agents()))
    return interactions.move(dataset.agent_updates())
