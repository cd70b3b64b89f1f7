"""Predicates and normalisation for IDs and category labels."""

import string
from collections.abc import Collection
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.schemas import MANDATORY_IDS

# Bots are always online and handle unlimited concurrent chats, so reports separate them from human agents.
AUTOMATED_AGENTS = ("BOT-0001",)

_TRIM_CHARS = " \t\u00a0"


def has_mandatory_ids(export: str = "interactions") -> Column:
    """Check that all mandatory IDs for `export` are non-null. Empty and blank strings count as present."""
    return reduce(and_, map(F.isnotnull, MANDATORY_IDS[export]))


def is_automated(automated_agents: Collection[str]) -> Column:
    return F.col("agent_id").isin(list(automated_agents)).alias("automated")


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return F.trim(text) == ""


def normalise_label(label: Column | str) -> Column:
    """Trim spaces, tabs and non-breaking spaces, and lowercase ASCII letters only."""
    return F.translate(
        F.btrim(label, F.lit(_TRIM_CHARS)),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
