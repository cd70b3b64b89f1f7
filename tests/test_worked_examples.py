"""Test each exact report on a few boundary-case rows against manually calculated results.

Unless a row says otherwise, it is a resolved one-minute Billing contact of customer c1 with agent a1, starting at
midnight on Monday 2024-01-01. All rows are synthetic test data.
"""

import math
from datetime import date

import pytest

from deskpulse.catalog import get_all_queries
from deskpulse.schemas import EXPORTS, STRING
from tests.support import assert_same_rows, at, delivery, interaction, write_tables

BOT = "BOT-0001"
MICROSECOND = 0.000001
TWO_TEAMS = [("a1", "Ann", "t1", at()), ("a2", None, "t2", None)]

EXAMPLES: dict[str, tuple[dict[str, list[tuple]], list[tuple]]] = {}


def register_example(
    query_name: str, expected: list[tuple], **tables: list[tuple]
) -> None:
    EXAMPLES[query_name] = tables, expected


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


def move(update_id: int, agent_id: str, team: str | None, **offset: float) -> tuple:
    return update_id, at(**offset), agent_id, "Ann", team, None


def unresolved(interaction_id: str, *details, **named) -> tuple:
    return interaction(interaction_id, *details, **named, resolution="Pending")


# Data quality

register_example(
    "check_mandatory_ids",
    interactions=[
        interaction("i1"),
        interaction("i1"),
        interaction("i2", " "),
        interaction("", None),
    ],
    agents=[("\t", None, None, None), (None, "Ann", "t1", None)],
    expected=[
        ("interactions", 4, 3, 1, 75.0),
        ("agents", 2, 1, 0, 50.0),
        ("supervisors", 0, 0, 0, None),
    ],
)
register_example(
    "check_duplicate_keys",
    interactions=[
        *[interaction("", None), interaction(None), interaction("i1")] * 2,
        interaction("i1", customer=None),
    ],
    agents=[(agent, None, None, None) for agent in ("a1", "A1", "a1 ")],
    supervisors=[("s1", None, "t1", None), ("s1", "t1", None, None)],
    expected=[
        ("interactions", "", 2, 1, False),
        ("interactions", "i1", 3, 2, True),
        ("supervisors", "s1", 2, 2, True),
    ],
)
register_example(
    "check_team_supervisors",
    interactions=[interaction("i1"), interaction("i1"), interaction("i2")],
    agents=TWO_TEAMS,
    supervisors=[
        ("s1", "", "t1", None),
        (None, "", "t1", None),
        *[("s2", "", "t2", None)] * 2,
        ("s3", "", None, None),
    ],
    expected=[("t1", 2, False, 2, 2), ("t2", 1, True, 0, 0)],
)
register_example(
    "check_broken_references",
    interactions=[
        interaction("i1"),
        interaction("i2", "A1"),
        interaction("i3", "A1"),
        interaction("i4", "a3"),
    ],
    agents=[*TWO_TEAMS, ("a3", "", None, None), (None, "", "t9", None)],
    supervisors=[("s1", "", "t1", None), ("s2", "", "t2 ", None)],
    expected=[
        ("unknown_agent", "A1", 2),
        ("agent_without_team", "a3", 1),
        ("team_without_supervisor", "t2", 0),
    ],
)
register_example(
    "check_interaction_times",
    interactions=[
        interaction("a day", seconds=86_400.9),
        interaction("zero", start=at(seconds=0.9), seconds=-0.5),
        interaction("longer", seconds=86_406),
        interaction("early", start=at(seconds=-MICROSECOND), seconds=-60),
        interaction("neither", start=None, seconds=None),
    ],
    agents=TWO_TEAMS,
    expected=[
        ("longer", "over_24_hours", "a1", 1440.1),
        ("early", "negative", "a1", -1.0),
        ("early", "before_hire", "a1", -1.0),
        ("neither", "missing_start", "a1", None),
        ("neither", "missing_end", "a1", None),
    ],
)
register_example(
    "find_double_logged_contacts",
    interactions=[
        *(
            interaction(f"i{n}", start=at(seconds=second))
            for n, second in enumerate([0, 0, 5, 10, 15 + MICROSECOND])
        ),
        interaction("colleague", "a2"),
    ],
    expected=[(f"i{n}", "i0", "a1", "c1", 4) for n in (1, 2, 3)],
)
register_example(
    "find_label_variants",
    interactions=[
        interaction("i1", issue="É", resolution="resolved\u00a0"),
        interaction("i2", issue="é"),
    ],
    agents=[("a1", "", team, None) for team in ("T1", "\tt1", "\tt1")],
    expected=[
        ("resolution", "Resolved", "Resolved", 1),
        ("resolution", "resolved\u00a0", "Resolved", 1),
        ("team", "T1", "\tt1", 1),
        ("team", "\tt1", "\tt1", 2),
    ],
)
register_example(
    "profile_input_columns",
    agents=[("", "é😀", None, at()), (" ", "é😀", None, at(days=1))],
    expected=[
        ("agents", "agent_id", 2, 0, 2, 2, 1, None, None),
        ("agents", "name", 2, 0, 1, 0, 2, None, None),
        ("agents", "team", 2, 2, 0, 0, None, None, None),
        ("agents", "hire_date", 2, 0, 2, None, None, at(), at(days=1)),
    ]
    + [
        (
            table,
            column.name,
            0,
            0,
            0,
            0 if column.dataType == STRING else None,
            None,
            None,
            None,
        )
        for table in ("interactions", "supervisors")
        for column in EXPORTS[table]
    ],
)
register_example(
    "suggest_agent_id_fixes",
    interactions=[
        interaction("i1"),
        interaction("i2", " A1"),
        interaction("i3", " A1"),
        interaction("i4", "a2 "),
    ],
    agents=[*TWO_TEAMS, ("A2", "", "t2", None)],
    expected=[(" A1", "a1", "t1", 2)],
)
register_example(
    "reconcile_row_counts",
    interactions=[
        interaction("i1"),
        interaction("i1"),
        interaction("i1", None),
        interaction("i2", "a2"),
    ],
    agents=TWO_TEAMS,
    supervisors=[("s1", "", "t1", None), (None, "", "t1", None)],
    expected=[(4, 1, 1, 2, 1, 3, 1)],
)
register_example(
    "compare_roster_exports",
    agents_csv=[
        ("agents.csv", line_no, line)
        for line_no, line in enumerate(
            [
                'a1,"Ann",t1,2024-01-01',
                "a1,Zoe",
                "a2,Unknown,02",
                "gone,,,soon",
                ",X",
                " ",
            ]
        )
    ],
    agents=[*TWO_TEAMS, (None, "Y", None, None)],
    supervisors=[("s1", "Sam", "t1", at())],
    expected=[
        ("agents", "a2", "changed", "Unknown", "Unknown", "02", "t2", None, None),
        ("agents", "gone", "removed", "Unknown", None, None, None, None, None),
        ("supervisors", "s1", "added", None, "Sam", None, "t1", None, at()),
    ],
)

# Interaction feed

register_example(
    "feed_latency_by_hour",
    interaction_feed=[
        delivery(1, interaction("i1", seconds=10.9), at(seconds=20.1)),
        delivery(2, interaction(None, seconds=24), at(seconds=20.9)),
        delivery(3, interaction("i3", seconds=None), at(hours=1)),
    ],
    expected=[
        (at(), 2, 2, 3.0, 10, 10, at(seconds=24)),
        (at(hours=1), 1, 1, None, None, None, at(seconds=24)),
    ],
)
register_example(
    "feed_outages",
    interaction_feed=[
        delivery(0, interaction("before", seconds=0)),
        *(
            delivery(n, interaction(f"held{n}", seconds=60 * n), at(minutes=16))
            for n in range(1, 11)
        ),
        delivery(600, interaction("after a quiet night", seconds=36_000)),
    ],
    expected=[(at(minutes=1), at(minutes=16), 15, 10, 10)],
)
register_example(
    "feed_redeliveries",
    interactions=[
        unresolved("stored"),
        interaction("resent"),
        interaction("never sent"),
    ],
    interaction_feed=[
        delivery(1, interaction("stored")),
        delivery(2, interaction("resent")),
        delivery(3, interaction("new", seconds=None)),
        delivery(4, interaction("new")),
    ],
    expected=[
        (day(1), "correction", 1, 0, 0, 0, 0, 0, 1),
        (day(1), "retry", 1, 0, 0, 0, 0, 0, 0),
        (day(1), "first", 1, 0, 0, 0, 0, 0, 0),
        (day(1), "closing", 1, 0, 0, 0, 1, 0, 0),
    ],
)
register_example(
    "feed_settling_curve",
    interactions=[interaction("stored")],
    interaction_feed=[
        delivery(2, interaction("new")),
        delivery(7, interaction("new")),
        delivery(8, interaction("stored"), at(days=20)),
    ],
    expected=[
        row
        for wait in (1, 5, 15, 60, 120, 360, 1440, 10_080, 43_200)
        for row in [
            (False, wait, 1, 1.0, float(wait >= 15)),
            (True, wait, 1, *[float(wait == 43_200)] * 2),
        ]
    ],
)
register_example(
    "feed_drift",
    interactions=[interaction("i1"), interaction("i2", seconds=120)],
    interaction_feed=[
        delivery(1, interaction("i3", issue="Outage")),
        delivery(2, unresolved("i4", seconds=121)),
    ],
    expected=[
        ("issue_type", 0.5, "Outage", 0.0, 0.5),
        ("resolution_status", 0.5, "Not Resolved", 0.0, 0.5),
        ("duration", 0.5, "up to 5 min", 0.0, 0.5),
        ("hour_of_day", 0.0, "0", 1.0, 1.0),
        ("missing_columns", 0.0, "", 1.0, 1.0),
    ],
)
register_example(
    "stream_batch_integrity",
    interaction_feed=[
        delivery(1, interaction("", seconds=0)),
        delivery(2, interaction("i2", seconds=-MICROSECOND)),
        delivery(3, interaction("i3", "stranger")),
        delivery(4, interaction(None)),
    ],
    agents=TWO_TEAMS * 2,
    expected=[(1, 4, 3, 1, 75.0, 25.0)],
)

# Teams

register_example(
    "top_teams",
    interactions=[
        *(interaction(f"i{n}", f"a{n}") for n in range(11, 32)),
        unresolved("i10", "a10"),
    ],
    agents=[(f"a{n}", "", f"t{n}", None) for n in range(10, 32)],
    supervisors=[
        *((f"s{n}", None, f"t{n}", None) for n in range(10, 32)),
        ("twin", "Unknown", "t11", None),
    ],
    expected=[(1, "t11", "Unknown", 2, 1.0, 2, 2, 1.0)]
    + [(n - 10, f"t{n}", "Unknown", 1, 1.0, 1, 1, 1.0) for n in range(12, 31)],
)
register_example(
    "team_performance_as_of",
    interactions=[
        interaction("just before", start=at(days=1, seconds=-MICROSECOND)),
        interaction("undated", start=None),
        interaction("at the move", start=at(days=1)),
        unresolved("stranger", "a9"),
    ],
    agents=TWO_TEAMS,
    agent_updates=[move(2, "a1", "t3", days=1), move(1, "a1", "overruled", days=1)],
    expected=[
        ("t1", 2, 1.0, 2, 2, 1.0),
        ("t3", 1, 1.0, 1, 1, 1.0),
        (None, 1, 1.0, 0, 1, 0.0),
    ],
)
register_example(
    "team_headcount",
    agents=TWO_TEAMS,
    agent_updates=[move(1, "a1", "t2", days=4), move(2, "new", "t1", days=14)],
    expected=[
        *[
            ("t1", None, 0, 0, 1),
            ("t1", day(1), 0, 1, 0),
            ("t1", day(8), 0, 0, 0),
            ("t1", day(15), 1, 0, 1),
        ],
        *[
            ("t2", None, 0, 0, 1),
            ("t2", day(1), 1, 0, 2),
            ("t2", day(8), 0, 0, 2),
            ("t2", day(15), 0, 0, 2),
        ],
    ],
)
register_example(
    "team_daily_trend",
    interactions=[
        interaction("i1"),
        interaction("i2", start=at(days=1, seconds=-MICROSECOND)),
        unresolved("i3", start=at(days=6)),
        unresolved("i4", start=at(days=7)),
    ],
    expected=[
        (None, day(1), 2, 1.0, 1.0, 2, 1.0),
        (None, day(7), 1, 0.0, 1.0, 3, 2 / 3),
        (None, day(8), 1, 0.0, 1.0, 2, 0.0),
    ],
)
register_example(
    "hour_of_week_load",
    interactions=[
        interaction("i1"),
        unresolved("i2", start=at(days=7)),
        interaction("i3", start=at(seconds=-MICROSECOND)),
        interaction("i4", start=None),
    ],
    expected=[(None, 1, 0, 2, 0.5, 1.0, 2 / 3), (None, 7, 23, 1, 1.0, 1.0, 1 / 3)],
)
register_example(
    "team_issue_totals",
    interactions=[interaction("i1"), unresolved("i2", "a9", issue=None, seconds=None)],
    agents=TWO_TEAMS,
    expected=[
        ("team_issue", "t1", "Billing", 1, 1.0, 1, 1, 1.0),
        ("team", "t1", None, 1, 1.0, 1, 1, 1.0),
        ("issue", None, "Billing", 1, 1.0, 1, 1, 1.0),
        *(
            (grain, None, None, 1, None, 0, 1, 0.0)
            for grain in ("team_issue", "team", "issue")
        ),
        ("all", None, None, 2, 1.0, 1, 2, 0.5),
    ],
)
register_example(
    "team_rate_changes",
    interactions=[
        interaction("easy"),
        unresolved("hard", issue="Outage"),
        interaction("easy again", start=at(days=7)),
        *(unresolved(f"hard{n}", issue="Outage", start=at(days=7)) for n in range(3)),
    ],
    expected=[(None, day(8), 4, 0.25, -0.25, -0.25, 0.0)],
)
register_example(
    "team_handoffs",
    interactions=[
        unresolved("i1"),
        unresolved("i2", "a2", start=at(hours=168)),
        unresolved("i3", start=at(hours=336, seconds=MICROSECOND)),
        interaction("i4", "a9", start=at(hours=337)),
        interaction("i5", start=at(hours=338)),
    ],
    agents=TWO_TEAMS,
    expected=[("t1", "t2", 1, 0, 0.5), ("t1", None, 1, 1, 0.5)],
)

# Customers

WEEK_BOUNDARY_INTERACTIONS = [
    interaction("i1"),
    unresolved("i2", "a2", start=at(hours=168)),
    interaction("i3", start=at(hours=336, seconds=MICROSECOND)),
    unresolved("other issue", "a9", issue="Refund"),
    unresolved("no customer", customer=None),
]
register_example(
    "customer_cases",
    interactions=WEEK_BOUNDARY_INTERACTIONS,
    expected=[
        ("i1", "c1", "Billing", at(), at(hours=168), 2, 2, False),
        ("i3", "c1", "Billing", *[at(hours=336, seconds=MICROSECOND)] * 2, 1, 1, True),
        ("other issue", "c1", "Refund", at(), at(), 1, 1, False),
    ],
)
register_example(
    "first_contact_resolution",
    interactions=WEEK_BOUNDARY_INTERACTIONS,
    agents=TWO_TEAMS,
    expected=[("t1", 2, 2, 1, 0.5), (None, 1, 0, 0, 0.0)],
)
register_example(
    "unresolved_backlog",
    interactions=[
        unresolved("i1"),
        interaction("i2"),
        interaction("i3", resolution=None),
        interaction("i4", "a2", start=at(days=30), resolution="resolved"),
        interaction("settled", customer="c2"),
    ],
    agents=TWO_TEAMS,
    expected=[("c1", "Billing", 2, at(), "i4", "a2", "t2")],
)
register_example(
    "customer_summary",
    interactions=[
        interaction("i1", issue="b", seconds=180),
        unresolved("i2", "a2", issue="Z", start=at(days=1)),
        interaction("i3", customer="", issue=None, start=None),
    ],
    expected=[
        ("c1", 2, 0.5, 2.0, 2, at(), at(days=1), "Z"),
        ("", 1, 1.0, None, 1, None, None, None),
    ],
)
register_example(
    "repeat_contact_curve",
    interactions=[
        interaction("i1"),
        interaction("back", start=at(days=2)),
        interaction("never back", customer="c2"),
    ],
    expected=[("Billing", True, 2, 2, 1, 0.5)],
)
register_example(
    "next_issue_patterns",
    interactions=[
        interaction("i1"),
        interaction("i2", issue="Refund", start=at(hours=168)),
        interaction("i3", start=at(hours=336, seconds=MICROSECOND)),
    ],
    expected=[("Billing", "Refund", 1, 0.5)],
)
register_example(
    "customer_cohorts",
    interactions=[
        interaction("i1", start=at(days=7, seconds=-MICROSECOND)),
        *(interaction(f"again{n}", start=at(days=7)) for n in range(2)),
        interaction("i2", customer="c2"),
    ],
    expected=[(day(1), 0, 2, 2, 1.0), (day(1), 1, 1, 2, 0.5)],
)

# Agents

register_example(
    "agent_team_history",
    agents=TWO_TEAMS[:1],
    agent_updates=[
        move(1, "a1", "t1", days=9),
        move(2, "a1", "t1", days=1),
        move(3, "a1", "overruled", days=2),
        move(4, "a1", None, days=2),
        move(5, "a1", None, days=3),
        move(6, "new", None, days=5),
    ],
    expected=[
        ("a1", 1, "t1", None, at(days=2)),
        ("a1", 2, None, at(days=2), at(days=9)),
        ("a1", 3, "t1", at(days=9), None),
        ("new", 1, None, at(days=5), None),
    ],
)
register_example(
    "transfer_performance",
    interactions=[
        unresolved("Monday before the move"),
        interaction("at the move on Friday", start=at(days=4)),
        interaction("Monday after", start=at(days=7)),
        interaction("still that week", start=at(days=11, seconds=-MICROSECOND)),
        interaction("a week on", start=at(days=11)),
    ],
    agents=TWO_TEAMS,
    agent_updates=[move(1, "a1", "t2", days=4)],
    expected=[(None, 1, 0.0, 1.0), (0, 3, 1.0, 1.0), (1, 1, 1.0, 1.0)],
)
register_example(
    "shift_hour_performance",
    interactions=[
        *(
            interaction(f"i{hour}", start=at(hours=hour))
            for hour in (0, 4, 8, 12, 16, 21)
        ),
        *(
            unresolved(f"never rests{hour}", BOT, start=at(hours=hour))
            for hour in range(48)
        ),
    ],
    expected=[
        (False, 1, 2, 1.0, 1.0),
        *((False, hour, 1, 1.0, 1.0) for hour in (5, 9, 13, 17)),
    ]
    + [(True, None, 48, 0.0, 1.0)],
)
register_example(
    "multitasking_performance",
    interactions=[
        interaction("i1"),
        interaction("as that ends", start=at(seconds=60)),
        interaction("during that", start=at(seconds=119)),
        *(unresolved(f"chat{n}", BOT) for n in range(9)),
    ],
    expected=[(False, 0, 2, 1.0, 1.0), (False, 1, 1, 1.0, 1.0), (True, 8, 9, 0.0, 1.0)],
)
register_example(
    "routing_shortlist",
    interactions=[
        *(interaction(f"lucky{n}") for n in range(5)),
        *(
            (interaction if n < 40 else unresolved)(f"steady{n}", "a2")
            for n in range(50)
        ),
        *(interaction(f"too few{n}", "a3") for n in range(4)),
    ],
    expected=[
        ("Billing", "a2", 50, 0.8, (42 - 2 * math.sqrt(9)) / 54, 1),
        ("Billing", "a1", 5, 1.0, 5 / 9, 2),
    ],
)
register_example(
    "agent_rank_in_team",
    interactions=[
        interaction("i0"),
        *(interaction(f"i{n}", f"a{n}") for n in (1, 2, 9)),
        unresolved("i3", "a3"),
    ],
    agents=[(f"a{n}", "", "t1", None) for n in (1, 2, 3, 4)],
    expected=[
        ("a1", "t1", 2, 1.0, 1, 3, 0.75),
        ("a2", "t1", 1, 1.0, 1, 3, 0.75),
        ("a3", "t1", 1, 0.0, 3, 3, 0.75),
    ],
)
register_example(
    "agent_mix_adjusted_resolution",
    interactions=[
        interaction("i1"),
        unresolved("i2", "a2"),
        unresolved("i3", "a3", issue=None),
    ],
    expected=[("a1", 1, 1, 0.5, 2.0), ("a2", 1, 0, 0.5, 0.0), ("a3", 1, 0, 0.0, None)],
)
register_example(
    "agent_weekly_change",
    interactions=[
        interaction("i1", start=at(days=7, seconds=-MICROSECOND)),
        unresolved("i2", start=at(days=7)),
        interaction("after a gap", start=at(days=21)),
    ],
    expected=[
        ("a1", day(1), 1, 1.0, 1.0, 0, None),
        ("a1", day(8), 1, 0.0, 1.0, 1, -1.0),
        ("a1", day(22), 1, 1.0, 1.0, 0, None),
    ],
)
register_example(
    "agent_recent_interactions",
    interactions=[
        *(interaction(f"i{n}") for n in range(12, 32)),
        unresolved("last", start=at(days=1)),
    ]
    + [interaction("a", start=None)],
    expected=[("a1", 1, "last", "c1", at(days=1), "Billing", 1.0, "Not Resolved")]
    + [
        ("a1", n - 10, f"i{n}", "c1", at(), "Billing", 1.0, "Resolved")
        for n in range(12, 31)
    ],
)
register_example(
    "agent_supervisor_roster",
    interactions=[interaction("i1"), interaction("i2", "a9")],
    agents=TWO_TEAMS,
    supervisors=[("s1", "Sam", "t1", None), (None, None, "t1", None)],
    expected=[
        ("a1", "Ann", "t1", "s1", "Sam", 1, at()),
        ("a1", "Ann", "t1", None, "Unknown", 1, at()),
        ("a2", "Unknown", "t2", None, None, 0, None),
    ],
)
register_example(
    "tenure_performance",
    interactions=[
        unresolved("before the hire", start=at(seconds=-MICROSECOND)),
        unresolved("no hire date", "a2"),
        interaction("i1", start=at(days=90, seconds=-MICROSECOND)),
        interaction("i2", start=at(days=90)),
    ],
    agents=TWO_TEAMS,
    expected=[(None, 2, 2, 0.0, 1.0), (0, 1, 1, 1.0, 1.0), (1, 1, 1, 1.0, 1.0)],
)
register_example(
    "stream_agent_leaderboard",
    interactions=[
        *(interaction(f"i{n}", f"a{n}") for n in range(10, 32)),
        interaction("second", "a31"),
    ],
    expected=[
        ("a31", 2, 1.0, 2, 2, 1.0),
        *((f"a{n}", 1, 1.0, 1, 1, 1.0) for n in range(10, 29)),
    ],
)

# Workload

CROSS_MIDNIGHT_INTERACTIONS = [
    interaction("over midnight", start=at(days=1, seconds=-30), seconds=90),
    interaction("as that ends", start=at(days=1, seconds=60)),
    *(
        interaction(f"parallel{n}", start=at(days=1, seconds=1770 + 10 * n))
        for n in range(2)
    ),
    interaction("no length", seconds=0.9),
    interaction("never closed", seconds=86_401),
]
register_example(
    "agent_busy_time",
    interactions=CROSS_MIDNIGHT_INTERACTIONS,
    expected=[("a1", day(1), 30, 30, 0), ("a1", day(2), 240, 190, 1650)],
)
register_example(
    "team_peak_concurrency",
    interactions=CROSS_MIDNIGHT_INTERACTIONS,
    expected=[
        (None, day(1), 1, at(days=1, seconds=-30)),
        (None, day(2), 2, at(days=1, seconds=1780)),
    ],
)
register_example(
    "half_hour_workload",
    interactions=CROSS_MIDNIGHT_INTERACTIONS,
    expected=[
        (None, at(hours=23.5), 1, 1, 30),
        (None, at(days=1), 3, 4, 170),
        (None, at(hours=24.5), 0, 2, 70),
    ],
)
register_example(
    "duration_percentiles",
    interactions=[
        *(interaction(f"i{minutes}", seconds=60 * minutes) for minutes in range(-1, 9)),
        interaction("open", seconds=None),
        interaction("no type", issue=None),
    ],
    expected=[("Billing", 10, 3.0, 7.0, 8.0), (None, 1, 1.0, 1.0, 1.0)],
)
register_example(
    "long_interaction_outliers",
    interactions=[
        interaction(f"i{n}", seconds=n, issue=None)
        for n in (0, 10, 11, 12, 13, 20, 50, 51)
    ],
    expected=[("i51", "a1", None, 51, 50)],
)
register_example(
    "issue_volume_spikes",
    interactions=[
        interaction(f"{issue}{days}-{n}", issue=issue, start=at(days=days))
        for issue, counts in {
            "just enough": {0: 3, 21: 7},
            "just short": {7: 4, 21: 7},
            "too soon": {20: 9},
        }.items()
        for days, count in counts.items()
        for n in range(count)
    ],
    expected=[("just enough", day(22), 7, 1.0, 1.0)],
)

# Stored tables and streaming jobs

register_example(
    "restate_daily_totals",
    interactions=[interaction("moved"), interaction("retried", start=at(days=2))],
    interaction_feed=[
        delivery(1, unresolved("moved", start=at(days=1))),
        delivery(2, interaction("moved", None)),
        delivery(
            3, interaction("retried", "a2", start=at(days=3, seconds=-MICROSECOND))
        ),
    ],
    expected=[(day(1), 1, 0, 1, 0), (day(2), 0, 1, 0, 0)],
)
register_example(
    "erase_customers",
    interactions=[
        interaction("request", issue="Data Request"),
        unresolved("other matter"),
        unresolved("kept version", customer="c2"),
        unresolved("kept version", customer="c2", issue="Data Request"),
    ],
    expected=[
        (*interaction("request", customer=None, issue="Data Request"), None),
        (*interaction("other matter", customer=None, resolution=None), None),
        (*unresolved("kept version", customer="c2"), None),
    ],
)
register_example(
    "stream_customer_sessions",
    interaction_feed=[
        delivery(
            n, interaction(f"i{n}", start=at(days=1, seconds=second)), batch_id=n % 2
        )
        for n, second in enumerate([-3600, -1800, 0, 1800 + MICROSECOND])
    ],
    expected=[
        ("c1", at(hours=23), at(days=1), 3, 3),
        ("c1", *[at(days=1, seconds=1800 + MICROSECOND)] * 2, 1, 1),
    ],
)
register_example(
    "stream_repeat_contacts",
    interaction_feed=[
        delivery(1, unresolved("a day later", start=at(days=1))),
        delivery(2, unresolved("just over", start=at(days=1, seconds=MICROSECOND))),
        delivery(3, interaction("i2", "a2"), batch_id=2),
        delivery(4, interaction("i1"), batch_id=2),
    ],
    expected=[("a day later", "c1", "Billing", at(days=1), "i2", "a2")],
)


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    tables, expected = EXAMPLES[name]
    assert_same_rows(
        get_all_queries()[name](spark, write_tables(tmp_path / name, **tables)),
        expected,
    )
