"""Derive a row's `change_type` relative to the initial snapshot, before any merges."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNCHANGED = "unchanged"
UPDATED = "updated"
INSERTED = "inserted"


def change_type(original_row: Column, current_row: Column) -> Column:
    """Classify a row's change. `original_row` is null for inserts; a reverted update counts as unchanged."""
    return (
        F.when(original_row.isNull(), INSERTED)
        .when(original_row == current_row, UNCHANGED)
        .otherwise(UPDATED)
    )
