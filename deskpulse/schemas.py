"""Explicit input schemas. No schema inference is used, and all columns are nullable."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
TIMESTAMP = TimestampType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
BOOLEAN = BooleanType()


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by `columns`."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Schemas of the three exports. Field order matches the CSV column order.
INTERACTIONS = build_schema(
    interaction_id=STRING,
    agent_id=STRING,
    customer_id=STRING,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    issue_type=STRING,
    resolution=STRING,
)
AGENTS = build_schema(agent_id=STRING, name=STRING, team=STRING, hire_date=TIMESTAMP)
SUPERVISORS = build_schema(
    supervisor_id=STRING, name=STRING, team=STRING, hire_date=TIMESTAMP
)

EXPORTS = {"interactions": INTERACTIONS, "agents": AGENTS, "supervisors": SUPERVISORS}

MANDATORY_IDS = {
    "interactions": ("interaction_id", "agent_id"),
    "agents": ("agent_id",),
    "supervisors": ("supervisor_id",),
}

FEED = build_schema(
    build_schema(delivery_id=LONG, batch_id=LONG, ingested_at=TIMESTAMP), INTERACTIONS
)
ARRIVAL = build_schema(ingested_at=TIMESTAMP, delivery_id=LONG)
AGENT_UPDATES = build_schema(build_schema(update_id=LONG, valid_from=TIMESTAMP), AGENTS)
CSV_LINES = build_schema(file_name=STRING, line_no=LONG, raw_line=STRING)

TEAM_INTERACTIONS = build_schema(INTERACTIONS, team=STRING)
ENRICHED_INTERACTIONS = build_schema(
    INTERACTIONS,
    agent_name=STRING,
    team=STRING,
    supervisor_id=STRING,
    supervisor_name=STRING,
    hire_date=TIMESTAMP,
    interaction_duration=DOUBLE,
    resolution_status=STRING,
)
