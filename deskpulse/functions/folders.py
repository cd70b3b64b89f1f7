"""Encode and extract string values in Hive-style partition directory names (`<column>=<value>`)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's placeholder for a null or empty partition value.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
SURROGATE_PREFIX = "~"

# File systems limit directory names to 255 bytes; leave room for the column name.
_MAX_VALUE_LENGTH = 240


def to_partition_value(text: Column) -> Column:
    """Return the text unchanged if it is a safe partition value, otherwise its hashed surrogate."""
    return F.when(needs_surrogate(text), to_surrogate(text)).otherwise(text)


def needs_surrogate(text: Column) -> Column:
    """Check whether the text would read back as null, make a hidden or invalid path, or look like a surrogate."""
    is_reserved = (
        text.isin("", NULL_PARTITION_VALUE)
        | text.startswith(SURROGATE_PREFIX)
        | text.endswith("._COPYING_")
    )
    escaped = F.regexp_replace(text, r"[\p{Punct}\p{Cntrl}]", "%XX")
    # Escaping at most triples the length, so short values can skip the regex.
    may_be_too_long = 3 * F.octet_length(text) > _MAX_VALUE_LENGTH
    return (
        is_reserved
        | text.contains("\0")
        | (may_be_too_long & (F.octet_length(escaped) > _MAX_VALUE_LENGTH))
    )


def to_surrogate(text: Column) -> Column:
    return F.concat(F.lit(SURROGATE_PREFIX), F.sha2(text, 256))


def extract_partition_value(column: str) -> Column:
    """Extract the value of `column` from the source file's parent directory name, or an empty string if absent."""
    # Decode twice: the path is URL-encoded on top of the partition value's own escaping.
    return unescape(
        unescape(
            F.regexp_extract("_metadata.file_path", f"/{column}=([^/]+)/[^/]+$", 1)
        )
    )


def unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
