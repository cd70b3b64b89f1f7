"""Test helpers for building small tables and comparing results."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskpulse import schemas
from deskpulse.operators.skew import BLOCK_ROWS_SETTING

TABLES = {
    **schemas.EXPORTS,
    **{f"{export}_csv": schemas.CSV_LINES for export in schemas.EXPORTS},
    "interaction_feed": schemas.FEED,
    "agent_updates": schemas.AGENT_UPDATES,
}

# Force small tables through the large-input code paths: disable broadcast joins and treat keys as skewed.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BLOCK_ROWS_SETTING: "5",
}


def at(text: str = "2024-01-01", **offset: float) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC) + timedelta(**offset)


def interaction(
    interaction_id: str | None,
    agent: str | None = "a1",
    customer: str | None = "c1",
    start: datetime | None = at(),
    seconds: float | None = 60,
    issue: str | None = "Billing",
    resolution: str | None = "Resolved",
) -> tuple:
    end = None if seconds is None else (start or at()) + timedelta(seconds=seconds)
    return interaction_id, agent, customer, start, end, issue, resolution


def delivery(
    delivery_id: int,
    record: tuple,
    ingested_at: datetime | None = None,
    batch_id: int = 1,
) -> tuple:
    return delivery_id, batch_id, ingested_at or at(minutes=delivery_id), *record


def to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def frame(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: StructType = schemas.INTERACTIONS,
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            to_arrow_table(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_stored_rows(data_dir: str, table: str) -> list[tuple]:
    return collect_rows(pq.read_table(f"{data_dir}/{table}.parquet"))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, with timestamps converted to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [
        tuple(
            cell.astimezone(UTC) if isinstance(cell, datetime) else cell for cell in row
        )
        for row in result
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, including duplicates, in any order. Floats are compared with a small tolerance."""

    def sort_rows(result) -> list[tuple]:
        def sort_key(row: tuple) -> tuple:
            return [repr(cell) for cell in row if not isinstance(cell, float)], [
                c for c in row if isinstance(c, float)
            ]

        return sorted(collect_rows(result), key=sort_key)

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(cell, rel=1e-12) if isinstance(cell, float) else cell
                for cell in expected_row
            )
    assert len(actual) == len(expected)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_before_commit() -> Iterator[None]:
    """Make the enclosed update fail after writing its data files but before committing the new version."""
    with mock.patch(
        "deskpulse.sources.versioned.write_bytes", side_effect=OSError
    ), pytest.raises(OSError):
        yield


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
