"""Append-only landing folders used as streaming file sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskpulse.functions.labels import has_mandatory_ids

# Name of the observation that reports each micro-batch's input metrics in the streaming query progress.
ARRIVALS_OBSERVATION = "arrivals"

# By default Spark ignores files over a week older than the newest. Lift that limit so late files are always read.
_NO_AGE_LIMIT = "36500d"


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_refresh: int | None = None,
    file_format: str = "parquet",
    **options: str | bool,
) -> DataFrame:
    """Stream existing and new files under `folder` recursively, reading each once and including `_metadata`."""
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_refresh:
        reader = reader.option("maxFilesPerTrigger", files_per_refresh)
    df = reader.options(
        recursiveFileLookup=True, maxFileAge=_NO_AGE_LIMIT, **options
    ).load(folder)
    return _observe_arrivals(df.select("*", "_metadata"))


def _observe_arrivals(df: DataFrame) -> DataFrame:
    """Attach input metrics. Times are in seconds; landing times use the storage clock, others the feed's clock."""
    landed_at = F.col("_metadata.file_modification_time").cast("double")
    metrics = {
        "records": F.count("*"),
        "oldest_landed": F.min(landed_at),
        "newest_landed": F.max(landed_at),
    }
    if "interaction_id" in df.columns:
        metrics["complete"] = F.count_if(has_mandatory_ids())
    if "ingested_at" in df.columns:
        ingested_at, end_time = (
            F.col(name).cast("double") for name in ("ingested_at", "end_time")
        )
        metrics["feed_lag"] = F.max(ingested_at) - F.max(
            F.when(end_time <= ingested_at, end_time)
        )
    return df.observe(
        ARRIVALS_OBSERVATION, *(value.alias(name) for name, value in metrics.items())
    )
