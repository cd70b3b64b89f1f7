"""Test the staffing plan against the textbook Erlang C formula."""

import math
from collections import defaultdict

import pytest

from deskpulse import Dataset
from deskpulse.models.staffing import staffing_plan, with_agents_needed
from deskpulse.schemas import DOUBLE, build_schema
from tests.support import assert_same_rows, frame, collect_rows

DEMAND_SCHEMA = build_schema(usual_contacts=DOUBLE, handling_seconds=DOUBLE)


def service_level(n_agents: int, load: float, handling_seconds: float) -> float:
    if n_agents <= load:
        return 0.0
    poisson_pmf = [
        math.exp(k * math.log(load) - load - math.lgamma(k + 1))
        for k in range(n_agents + 1)
    ]
    wait_term = poisson_pmf[n_agents] * n_agents / (n_agents - load)
    return 1 - wait_term / (math.fsum(poisson_pmf[:n_agents]) + wait_term) * math.exp(
        -(n_agents - load) * 20 / handling_seconds
    )


def check_staffing(rows: list[tuple], target: float = 0.8) -> None:
    assert rows
    for *_, contacts, handling_seconds, load, n_agents, level in rows:
        assert load == pytest.approx(contacts * handling_seconds / 1800)
        assert level == pytest.approx(
            service_level(n_agents, load, handling_seconds), rel=1e-7
        )
        assert service_level(n_agents - 1, load, handling_seconds) < target <= level


def test_matches_textbook_erlang_c_example(spark):
    ((*_, load, n_agents, level),) = collect_rows(
        with_agents_needed(frame(spark, [(100.0, 180.0)], DEMAND_SCHEMA))
    )
    assert (load, n_agents, round(level, 3)) == (10.0, 14, 0.888)


@pytest.mark.parametrize("target", [0.01, 0.8, 0.999999])
def test_finds_minimum_agents_meeting_target_across_loads(spark, target):
    demand = [
        (contacts, seconds)
        for contacts in (0.001, 1.0, 47.5, 2000.0)
        for seconds in (1.0, 300.0, 86_400.0)
    ]
    check_staffing(
        collect_rows(with_agents_needed(frame(spark, demand, DEMAND_SCHEMA), target)),
        target,
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_plan_averages_half_hourly_demand_over_active_days(spark, request, tables):
    data = Dataset(spark, request.getfixturevalue(tables))
    team_by_agent = {agent: team for agent, _, team, _ in collect_rows(data.agents())}
    durations_by_slot = defaultdict(list)
    dates_by_weekday = defaultdict(set)
    for agent, start, seconds in collect_rows(
        data.facts().select("agent_id", "start_time", "duration_seconds")
    ):
        if agent != "BOT-0001" and seconds is not None and 0 < seconds <= 86_400:
            durations_by_slot[
                team_by_agent.get(agent),
                start.isoweekday(),
                start.hour * 60 + start.minute // 30 * 30,
            ].append(seconds)
            dates_by_weekday[start.isoweekday()].add(start.date())

    plan = collect_rows(staffing_plan(spark, data.folder))
    expected_demand = [
        (*slot, len(values) / len(dates_by_weekday[slot[1]]), sum(values) / len(values))
        for slot, values in durations_by_slot.items()
    ]
    assert_same_rows([row[:5] for row in plan], expected_demand)
    check_staffing(plan)


def test_empty_input_returns_empty_plan(spark, empty_dir):
    assert staffing_plan(spark, empty_dir).collect() == []


def test_unreachable_service_level_target_raises(spark):
    with pytest.raises(ValueError):
        with_agents_needed(frame(spark, [], DEMAND_SCHEMA), answered_share=1)
