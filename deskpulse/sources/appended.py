"""An append-only streaming sink that writes one folder per refresh, making retries idempotent."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskpulse.schemas import LONG, build_schema
from deskpulse.sources.by_team import read_by_team, write_by_team
from deskpulse.sources.filesystem import exists, is_committed, list_names
from deskpulse.sources.tables import create_empty_df, read_table, write_table

_DELIVERY_ID_SCHEMA = build_schema(delivery_id=LONG)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table that supports retracting deliveries if `schema` includes `delivery_id`.

    When files arrive out of order, a stored delivery may be superseded by an earlier one. Its
    ID is then recorded as a tombstone under `withdrawn`, and its rows are filtered out on read.
    """

    spark: SparkSession
    path: str
    schema: StructType
    split_by_team: bool = False

    @property
    def rows_path(self) -> str:
        """The data folder, which a downstream stream can use as its source."""
        return f"{self.path}/rows"

    def append(
        self, refresh_id: int, df: DataFrame, tombstones: DataFrame | None = None
    ) -> None:
        if tombstones is not None:
            self._write(
                tombstones.select(_DELIVERY_ID_SCHEMA.names),
                "withdrawn",
                refresh_id,
                write_table,
            )
        write_fn = write_by_team if self.split_by_team else write_table
        self._write(df.select(self.schema.names), "rows", refresh_id, write_fn)

    def read(self) -> DataFrame:
        latest_refresh_id = self._newest_refresh()
        if latest_refresh_id is None:
            return create_empty_df(self.spark, self.schema)
        committed_filter = F.col("refresh") <= latest_refresh_id
        read_fn = read_by_team if self.split_by_team else read_table
        df = read_fn(
            self.spark, self.rows_path, build_schema(self.schema, refresh=LONG)
        ).filter(committed_filter)
        if exists(self.spark, f"{self.path}/withdrawn"):
            tombstones = read_table(
                self.spark,
                f"{self.path}/withdrawn",
                build_schema(_DELIVERY_ID_SCHEMA, refresh=LONG),
            )
            df = df.join(
                tombstones.filter(committed_filter), "delivery_id", "left_anti"
            )
        return df.select(self.schema.names)

    def _write(
        self,
        df: DataFrame,
        subfolder: str,
        refresh_id: int,
        write_fn: Callable[[DataFrame, str], object],
    ) -> None:
        folder = f"{self.path}/{subfolder}/refresh={refresh_id:012d}"
        if not is_committed(self.spark, folder):
            write_fn(df, folder)

    def _newest_refresh(self) -> int | None:
        for name in reversed(list_names(self.spark, self.rows_path)):
            if is_committed(self.spark, f"{self.rows_path}/{name}"):
                return int(name.removeprefix("refresh="))
        return None
