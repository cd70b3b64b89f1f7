"""Reference implementations of the reports in DuckDB SQL.

Each `<report>.sql` sits next to the report's Spark code and defines its result as simply as possible,
without optimizing for scale. The tests compare the two implementations.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definition(report: str) -> str:
    """Return a single SQL statement that computes `report` from views named after the input tables."""
    cleaned_tables_sql, report_sql = (
        _read(name) for name in ("cleaned_tables", report)
    )
    return f"{cleaned_tables_sql}SELECT * FROM (\n{report_sql})"


def _read(name: str) -> str:
    for path in _PACKAGE_DIR.rglob(f"{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise LookupError(f"No SQL definition of {name}")
