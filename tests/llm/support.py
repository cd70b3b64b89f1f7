"""Helpers for building small test corpora. All texts, labels and vectors are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "ÉCOLE École école İstanbul ß 日本語 🙂 no\u00a0break e\u0301",
    "nul\x00byte and_under-score 12:30 [x] `y` {z}\x7f",
    "x" * 100_000,
    "x" * 99_999 + "y",
    "again and " * 30_000,
]

_VOCABULARY = [
    a + b + c
    for a in "bdfgklmn"
    for b in "aeiou"
    for c in ("", "n", "ra", "ston", "lé", "mik")
]
_FREQUENCIES = [1 / rank for rank in range(1, len(_VOCABULARY) + 1)]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Nonsense words used as placeholders for toxic terms.
INSULTS = ["zorbak", "zorbakish", "zorbaks", "quibnar", "vexwump"]


def prose(rng: random.Random, n_words: int) -> str:
    words = rng.choices(_VOCABULARY, _FREQUENCIES, k=n_words)
    return " ".join(word + rng.choice([""] * 8 + [".", ","]) for word in words)


def junk(rng: random.Random, n_words: int) -> str:
    corrupt_word = rng.choice(
        [
            lambda word: f"{word}$$$",
            lambda word: f"{word} " * 6,
            lambda word: f"{word.upper()} |",
        ]
    )
    return " ".join(map(corrupt_word, prose(rng, n_words).split()))


def insulting(rng: random.Random, n_words: int) -> str:
    words = prose(rng, n_words).split()
    for _ in range(4):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def between_spaces(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def find_word_matches(text: str | None) -> list[re.Match]:
    return list(
        re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))
    )


def arrow(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name].names, row, strict=True)) for row in rows],
        SCHEMAS[table_name],
    )


def table(
    spark: SparkSession, table_name: str, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(arrow(table_name, rows)).repartition(partitions)


def documents(
    spark: SparkSession, texts: Sequence[str | None], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return table(spark, "documents", enumerate(texts), partitions)


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "labels", [(*row, None) for row in rows]).selectExpr(
        "doc_id", "quality AS label"
    )


def with_conflicting_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add columns that collide with an operator's internal columns, plus others with edge-case names and types."""
    extra_cols = [
        F.lit(f"my {name}").alias(name) for name in (*col_names, "found", "_0", "a.b c")
    ]
    return df.select("*", *extra_cols, F.create_map(F.lit("k"), F.lit(1)).alias("tags"))


def write_corpus(output_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write each corpus table as Parquet and return the directory. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            arrow(table_name, rows_by_table.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id or 0))
