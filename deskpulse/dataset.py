"""Raw and cleaned views of a directory of input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deskpulse import schemas
from deskpulse.operators import cleaning
from deskpulse.sources.layout import StorageLayout
from deskpulse.sources.tables import read_table


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables under `folder`, each stored as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def raw(self, export: str) -> DataFrame:
        """Read the raw `interactions`, `agents` or `supervisors` table."""
        return self._read(export, schemas.EXPORTS[export])

    def raw_exports(self) -> dict[str, DataFrame]:
        return {export: self.raw(export) for export in schemas.EXPORTS}

    def csv_lines(self, export: str) -> DataFrame:
        """Read an export's archived CSV files, one row per physical line."""
        return self._read(f"{export}_csv", schemas.CSV_LINES)

    def feed(self) -> DataFrame:
        """Read the interaction feed as delivered, including retries and corrections."""
        return self._read("interaction_feed", schemas.FEED)

    def agent_updates(self) -> DataFrame:
        return self._read("agent_updates", schemas.AGENT_UPDATES)

    def interactions(self) -> DataFrame:
        return cleaning.clean_interactions(self.raw("interactions"))

    def facts(self, up_to: str = "resolution") -> DataFrame:
        """Return the cleaned, narrow fact table used by reports; see `cleaning.build_interaction_facts`."""
        return cleaning.build_interaction_facts(self.raw("interactions"), up_to)

    def agents(self) -> DataFrame:
        return cleaning.clean_agents(self.raw("agents"))

    def supervisors(self) -> DataFrame:
        return cleaning.clean_supervisors(self.raw("supervisors"))

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, StorageLayout(self.folder).stored(name), schema)
