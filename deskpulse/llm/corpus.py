"""Corpus table readers and column helpers shared by all operators."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Corpus:
    """Reader for the tables under `folder`, each stored as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents: `doc_id`, `text` and any other columns."""
        return self._read("documents")

    def labels(self, label_column: str) -> DataFrame:
        """Read `doc_id` and the 0/1 column `label_column`, aliased to `label`."""
        return self._read("labels").select("doc_id", F.col(label_column).alias("label"))

    def benchmark(self) -> DataFrame:
        """Read `item_id` and `text` of the test items that must be excluded from training."""
        return self._read("benchmark")

    def embeddings(self) -> DataFrame:
        """Read the embeddings: `vec_id` and `embedding`."""
        return self._read("embeddings")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


class PassthroughColumns:
    """Passes input columns through an operator under positional aliases to avoid collisions with its own columns."""

    def __init__(self, rows: DataFrame, **working_columns: Column):
        self._names = {f"_{i}": name for i, name in enumerate(rows.columns)}
        self.rows = rows.select("*", *working_columns.values()).toDF(
            *self._names, *working_columns
        )

    def restore(self, rows: DataFrame, **results: Column) -> DataFrame:
        """Restore the input columns. Each result replaces its same-named column (case-insensitive) or is appended."""
        restored = [
            results.get(name.lower(), F.col(alias)).alias(name)
            for alias, name in self._names.items()
        ]
        existing = {name.lower() for name in self._names.values()}
        return rows.select(
            *restored,
            *(
                column.alias(name)
                for name, column in results.items()
                if name not in existing
            ),
        )
