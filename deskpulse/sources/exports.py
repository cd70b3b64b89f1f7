"""Readers for the support desk's CSV exports, using explicit schemas.

Parsing is lenient. Every non-blank line produces a row: missing fields, empty fields and invalid timestamps
become null, and extra fields are dropped. Multiline records are not supported. Only LF terminates a
record: a CR directly before it is stripped, and any other CR is treated as data.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskpulse.functions.folders import unescape, extract_partition_value
from deskpulse.functions.labels import is_blank
from deskpulse.functions.utc import parse_iso
from deskpulse.operators.joins import join_dimension
from deskpulse.schemas import STRING, TIMESTAMP, build_schema
from deskpulse.sources.landing import read_folder_stream
from deskpulse.sources.workspace import materialize

# Delimiter and quoting options for the exports.
_CSV_DIALECT = {"sep": ",", "quote": '"', "escape": "\\", "mode": "PERMISSIVE"}

# Matches a line truncated right after an opening quote. Spark's parser would treat that quote as the field value.
_TRAILING_OPEN_QUOTE_PATTERN = r'(?s)\A(?:(?:"(?:\\.|[^"\\])*+"|(?!"))[^,]*+,)*+"\z'

# Spark's parser fails on lines that exceed its column limit. Lines up to this size can't exceed it.
_MAX_PARSER_LINE_BYTES = 20_000

# Matches one field, capturing its optional leading quoted content and the remaining text up to the comma.
_FIELD_PATTERN = r'(?:"((?:\\.|[^"\\])*+\\?)"?)?+([^,]*+)'


def get_timestamp_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == TIMESTAMP]


def with_parsed_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """Drop blank lines and parse each `raw_line` into string columns for the fields of `schema`.

    `miscounted` is set when a line has too few or too many fields. Lenient and strict loads share
    this function, so they always split lines identically.
    """
    line = F.col("raw_line")
    is_truncated = line.endswith('"') & line.rlike(_TRAILING_OPEN_QUOTE_PATTERN)
    parsed = F.from_csv(
        F.when(is_truncated, F.concat(line, F.lit('"'))).otherwise(line),
        build_schema(
            **dict.fromkeys(schema.names, STRING), miscounted=STRING
        ).simpleString(),
        {**_CSV_DIALECT, "columnNameOfCorruptRecord": "miscounted"},
    )
    fields = F.when(F.octet_length(line) <= _MAX_PARSER_LINE_BYTES, parsed).otherwise(
        _parse_leading_fields(line, schema)
    )
    # The `inline` generator ensures each line is parsed once, however many downstream expressions use its fields.
    return lines.filter(~is_blank(line)).select("*", F.inline(F.array(fields)))


def with_parsed_timestamps(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse timestamps without the CSV parser, which guesses at partial values and uses the session time zone."""
    return df.withColumns(
        {name: parse_iso(F.col(name)) for name in get_timestamp_columns(schema)}
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, header: bool = False
) -> DataFrame:
    """Read a CSV file or folder. Header lines are treated as data unless `header` is set."""
    parsed_df = with_parsed_fields(
        spark.read.text(path, lineSep="\n").select(_raw_line()), schema
    )
    if header:
        parsed_df = parsed_df.filter(
            ~reduce(and_, (F.lower(name).eqNullSafe(name) for name in schema.names))
        )
    return with_parsed_timestamps(parsed_df.select(schema.names), schema)


def read_csv_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_refresh: int | None = None,
) -> DataFrame:
    """Stream the CSV exports that land in `folder`, adding each row's source `file_name`.

    A large export may arrive as part files in a `file_name=<name>` partition folder.
    """
    lines = read_folder_stream(
        spark,
        folder,
        build_schema(value=STRING),
        files_per_refresh,
        "text",
        lineSep="\n",
    )
    file_name = F.coalesce(
        F.nullif(extract_partition_value("file_name"), F.lit("")),
        unescape(F.col("_metadata.file_name")),
    )
    parsed_df = with_parsed_fields(
        lines.select(_raw_line(), file_name.alias("file_name")), schema
    )
    return with_parsed_timestamps(parsed_df.select(*schema.names, "file_name"), schema)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the physical lines of a file or folder as `file_name`, `line_no` and `raw_line`.

    Large files are read in splits. Lines are numbered within each split, then offset by the line counts
    of the preceding splits, so no task has to process a whole file.
    """
    split_keys = ["file_path", "file_block_start"]
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            *(F.col("_metadata")[name].alias(name) for name in split_keys),
            unescape(F.col("_metadata.file_name")).alias("file_name"),
            F.monotonically_increasing_id().alias("serial"),
            _raw_line(),
        ),
        "lines",
    )
    preceding_window = (
        Window.partitionBy("file_path")
        .orderBy("file_block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        lines.groupBy(split_keys)
        .agg(F.min("serial").alias("first"), F.count("*").alias("lines"))
        .select(
            *split_keys,
            (
                F.zeroifnull(F.sum("lines").over(preceding_window)) + 1 - F.col("first")
            ).alias("offset"),
        )
    )
    line_no = (F.col("serial") + F.col("offset")).alias("line_no")
    return join_dimension(
        lines, materialize(offsets, "splits"), split_keys, ["serial"]
    ).select("file_name", line_no, "raw_line")


def _raw_line() -> Column:
    line = F.col("value")
    return (
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("raw_line")
    )


def _parse_leading_fields(line: Column, schema: StructType) -> Column:
    """Emulate Spark's CSV parser with regexes, ignoring any fields beyond those in `schema`."""

    def extract_field(index: int) -> Column:
        pattern = rf"(?s)\A(?:{_FIELD_PATTERN},){{{index}}}{_FIELD_PATTERN}"
        quoted = F.regexp_replace(
            F.regexp_extract(line, pattern, 3), r'\\(["\\])', "$1"
        )
        return F.nullif(F.concat(quoted, F.regexp_extract(line, pattern, 4)), F.lit(""))

    corrupt_record = F.when(
        ~line.rlike(
            rf"(?s)\A(?:{_FIELD_PATTERN},){{{len(schema) - 1}}}{_FIELD_PATTERN}\z"
        ),
        line,
    ).alias("miscounted")
    return F.struct(
        *(extract_field(index).alias(name) for index, name in enumerate(schema.names)),
        corrupt_record,
    )
