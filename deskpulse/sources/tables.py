"""Read and write unpartitioned, partitioned and catalog tables.

Writers overwrite existing data and let errors propagate. They write compressed Parquet by default;
`table_format` accepts any other format available in the session, such as Delta.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from deskpulse.operators.joins import can_broadcast

PARQUET = "parquet"
COMPRESSION = "snappy"

# File formats that need an explicit schema to avoid inference. Other formats store their own and reject a supplied one.
PLAIN_FORMATS = {PARQUET, "orc", "avro", "json"}

_SMALL_TABLE_WRITERS = 8

# Dictionary encoding of high-cardinality columns makes writes slower and files larger.
_HIGH_CARDINALITY_COLUMNS = (
    "interaction_id",
    "customer_id",
    "start_time",
    "end_time",
    "delivery_id",
)
ENCODING_OPTIONS = {
    "compression": COMPRESSION,
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in _HIGH_CARDINALITY_COLUMNS
    },
}

# These options override the session configuration.
_OVERWRITE_OPTIONS = {
    # A team with no rows must not keep its stale partition.
    "partitionOverwriteMode": "static",
    # Streaming jobs rely on the _SUCCESS marker to detect a completed write.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(1)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so that no Python worker is needed."""
    columns = (F.lit([row[index] for row in rows]) for index in range(len(schema)))
    return spark.range(1, numPartitions=1).select(
        F.inline(F.arrays_zip(*columns).cast(ArrayType(schema)))
    )


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    table_format: str = PARQUET,
    folders: Sequence[str] = (),
) -> DataFrame:
    """Read the table at `path`. If `folders` is given, only those partition directories are listed and read."""
    reader = spark.read.format(table_format)
    if folders:
        return reader.schema(schema).option("basePath", path).load(list(folders))
    return (
        reader.schema(schema).load(path)
        if table_format in PLAIN_FORMATS
        else reader.load(path).to(schema)
    )


def write_table(frame: DataFrame, path: str, table_format: str = PARQUET) -> DataFrame:
    """Write `frame` to `path` and return a DataFrame that reads the written table."""
    _build_overwrite_writer(frame, table_format).save(path)
    return read_table(frame.sparkSession, path, frame.schema, table_format)


def write_partitioned(
    frame: DataFrame,
    path: str,
    partition_by: str | Sequence[str],
    sort_by: Sequence[str] = (),
    table_format: str = PARQUET,
    rebalance: bool = True,
) -> None:
    """Write `frame` partitioned by `partition_by`, with each file sorted by `sort_by`.

    Rebalancing coalesces a small partition into one file and splits a large one across tasks. It would
    leave a single task writing every file of a small table, so small tables are repartitioned to write in parallel.
    With `rebalance=False`, each task writes its own rows without a shuffle.
    """
    partition_columns = (
        [partition_by] if isinstance(partition_by, str) else list(partition_by)
    )
    if not rebalance:
        output_df = frame
    elif can_broadcast(frame):
        output_df = frame.repartition(_SMALL_TABLE_WRITERS, *partition_columns)
    else:
        output_df = frame.hint("rebalance", *partition_columns)
    _build_overwrite_writer(
        output_df.sortWithinPartitions(*partition_columns, *sort_by), table_format
    ).partitionBy(*partition_columns).save(path)


def save_named_table(
    frame: DataFrame, name: str, path: str | None = None, table_format: str = PARQUET
) -> DataFrame:
    """Create or replace a catalog table, stored at `path` if given and in the warehouse otherwise."""
    _build_overwrite_writer(frame, table_format).saveAsTable(
        name, **({"path": path} if path else {})
    )
    return frame.sparkSession.table(name)


def get_warehouse_path(spark: SparkSession, name: str) -> str:
    """Return a table's warehouse path. An explicit path lets a session with a new in-memory catalog overwrite its files."""
    database, _, table = name.replace("`", "").rpartition(".")
    location = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{location.rstrip('/')}/{table.lower()}"


def _build_overwrite_writer(frame: DataFrame, table_format: str) -> DataFrameWriter:
    return (
        frame.write.format(table_format)
        .mode("overwrite")
        .options(**ENCODING_OPTIONS, **_OVERWRITE_OPTIONS)
    )
