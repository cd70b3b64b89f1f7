"""Represent interactions as spans: half-open intervals in integer epoch seconds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions import utc

# Longer durations indicate a contact that was never closed, rather than actual handling time.
MAX_PLAUSIBLE_DURATION_SECONDS = utc.DAY


def get_valid_spans(facts: DataFrame) -> DataFrame:
    """Filter to facts with a positive, plausible duration and add `span_start` and `span_end`."""
    return facts.filter(
        F.col("duration_seconds").between(1, MAX_PLAUSIBLE_DURATION_SECONDS)
    ).withColumns(
        {
            "span_start": F.unix_seconds("start_time"),
            "span_end": F.unix_seconds("end_time"),
        }
    )


def split_into_slots(spans: DataFrame, slot_seconds: int) -> DataFrame:
    """Explode spans into one row per overlapping UTC `slot`, with the overlap as `piece_start` and `piece_end`."""
    first_slot = utc.floor_to(F.col("span_start"), slot_seconds)
    last_slot = utc.floor_to(F.col("span_end") - 1, slot_seconds)
    return spans.withColumn(
        "slot", F.explode(F.sequence(first_slot, last_slot, F.lit(slot_seconds)))
    ).withColumns(
        {
            "piece_start": F.greatest("span_start", "slot"),
            "piece_end": F.least("span_end", F.col("slot") + slot_seconds),
        }
    )


def to_boundary_events(spans: DataFrame) -> DataFrame:
    """Emit two events per span and UTC day (`slot`): a `change` of 1 at the start `second` and -1 at the end.

    Each day starts with zero open spans, so running sums can be partitioned by day.
    """
    start_event = F.struct(
        F.col("piece_start").alias("second"), F.lit(1).alias("change")
    )
    end_event = F.struct(F.col("piece_end").alias("second"), F.lit(-1).alias("change"))
    return split_into_slots(spans, utc.DAY).select(
        "*", F.inline(F.array(start_event, end_event))
    )
