"""Input and output paths for the batch job, relative to a base folder on any Hadoop file system."""

from dataclasses import dataclass


@dataclass(frozen=True)
class StorageLayout:
    """Resolves paths under `base`. Set `exports` to read the raw exports from a different folder."""

    base: str
    exports: str | None = None

    def csv(self, export: str) -> str:
        """Return the path of a raw export, which may be a CSV file or a folder of CSV files."""
        return StorageLayout(self.exports or self.base)._under(f"{export}.csv")

    def stored(self, table: str) -> str:
        """Return the path of an input's typed but uncleaned Parquet copy."""
        return self._under(f"{table}.parquet")

    @property
    def quarantine(self) -> str:
        return self._under("quarantine")

    @property
    def enriched_interactions(self) -> str:
        return self._under("curated/interactions")

    @property
    def team_interactions(self) -> str:
        return self._under("curated/team_interactions")

    @property
    def clean_agents(self) -> str:
        return self._under("curated/agents")

    @property
    def clean_supervisors(self) -> str:
        return self._under("curated/supervisors")

    def report(self, name: str) -> str:
        return self._under(f"reports/{name}")

    def _under(self, relative_path: str) -> str:
        return f"{str(self.base).rstrip('/')}/{relative_path}"
