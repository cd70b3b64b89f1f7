"""Small synthetic test tables that concentrate edge cases seen only occasionally in real exports.

They cover exact and conflicting duplicates, skew toward one agent and one customer, nulls in every
column, timestamp ties, timestamps at and on either side of the report thresholds, team names that
are unsafe in partition paths, mistyped agent IDs, and a feed with an outage and out-of-order
batches.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import at, delivery, interaction, write_tables

EDGE_CASE_TEAMS = [
    None,
    "",
    " ",
    "02",
    "2",
    "North",
    "north",
    "North ",
    "a/b=c: 100%",
    "a%2Fb",
    "{x}*[y]?+",
    "2024-01-01",
    "null",
    "..",
    "~tilde",
    "two\nlines",
    "夜間サポート",
    "Équipe 😀",
    "__HIVE_DEFAULT_PARTITION__",
    "x._COPYING_",
    "long " * 80,
    "/" * 90,
    "\t" * 90,
    "nul\0byte",
]

_TEAMS = EDGE_CASE_TEAMS + ["02", "North"] * 5
_AGENTS = [f"a{i}" for i in range(30)] + ["", " ", "A1", "a1 ", None]
_CUSTOMERS = [f"c{i}" for i in range(12)] + ["big"] * 10 + ["", None]
_ISSUES = (
    ["Billing"] * 8
    + ["Refund"] * 2
    + ["billing", "Billing\u00a0", "\tREFUND", "É", "é", "～", "😀", "", None]
)
_OUTCOMES = ["Resolved"] * 6 + [
    "Pending",
    "Abandoned",
    "Unresolved",
    "resolved",
    "Resolved ",
    "",
    "note " * 400,
    None,
]
_DURATIONS = [0, 0.4, 1, 59.9, 300, 300, 1800, 3600, 7200, 86_400, 86_401, -90, None]
_OFFSETS = [0, 0, 0, 5, 10, 15.000001, 0.7, 1800, 3600, 5400.000001, 43_200, 86_399]
_DAYS = [0, 1, 7, 14, 21, 22, 22, 22, 23, 29, 45, 62, 63, 70, 71, 77, 78, 84, 90]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    choice = random.Random(seed).choice

    def make_timestamp() -> datetime:
        return at(days=choice(_DAYS), seconds=choice(_OFFSETS))

    def make_interaction(id_range: range) -> tuple:
        start_time = make_timestamp()
        duration_seconds = choice(_DURATIONS)
        return (
            choice(
                [f"i{choice(id_range)}"] * 17 + ["hot", "hot", choice(["", " ", None])]
            ),
            choice([choice(_AGENTS), choice(_AGENTS), "BOT-0001"]),
            choice(_CUSTOMERS),
            choice([start_time] * 19 + [None]),
            (
                None
                if duration_seconds is None
                else start_time + timedelta(seconds=duration_seconds)
            ),
            choice(_ISSUES),
            choice(_OUTCOMES),
        )

    def make_roster_row(person_id: str | None) -> tuple:
        hired_at = choice(
            [
                None,
                at("1969-12-31 23:59:59.5"),
                at(days=-90),
                at(days=-90, seconds=5),
                make_timestamp(),
            ]
        )
        return (
            person_id,
            choice([None, None, "", "Ann", "Unknown", "Zoë", "Émile"]),
            choice(_TEAMS),
            hired_at,
        )

    def make_arrival_time(row: tuple) -> datetime:
        return (row[4] or row[3] or at()) + timedelta(
            seconds=choice([-3, 0, 2.5, 1800, 7200, 7200.000001, 500_000])
        )

    interactions = [make_interaction(range(900)) for _ in range(1200)]
    feed_rows = [make_interaction(range(750, 1200)) for _ in range(700)] + [
        choice(interactions) for _ in range(100)
    ]
    agents = [
        make_roster_row(choice(_AGENTS[4:] + ["BOT-0001", "idle"])) for _ in range(70)
    ]
    supervisors = [
        make_roster_row(choice([f"s{choice(range(30))}"] * 9 + [None]))
        for _ in range(40)
    ]
    agent_updates = [
        make_roster_row(
            choice([choice(_AGENTS[:20] + [None]), choice(["BOT-0001", "new"])])
        )
        for _ in range(110)
    ] + agents[:10]
    mistyped_id_rows = [
        interaction(f"typo{i}", agent_id)
        for i, agent_id in enumerate(["IDLE", " idle\t", "Twin", "TWIN"])
    ]
    data_requests = [interaction("request", "AG0000002", "big", issue="Data Request")]
    similar_id_agents = [
        (agent_id, "Ann", "02", None) for agent_id in ("idle", "twin", "TWIN")
    ]
    delayed_deliveries = [
        delivery(
            1000 + i,
            interaction(f"held{i}", start=at(days=200, minutes=i)),
            at(days=200, hours=5),
        )
        for i in range(12)
    ]
    return write_tables(
        output_dir,
        interactions=interactions
        + interactions[:100]
        + mistyped_id_rows
        + data_requests,
        agents=agents + agents[:10] + similar_id_agents,
        supervisors=supervisors + supervisors[:5],
        interaction_feed=[
            (delivery_id, choice(range(-2, 7)), make_arrival_time(row), *row)
            for delivery_id, row in enumerate(feed_rows)
        ]
        + delayed_deliveries,
        agent_updates=[
            (update_id, make_timestamp(), *row)
            for update_id, row in enumerate(agent_updates)
        ],
    )
