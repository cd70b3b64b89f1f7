from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from deskpulse.functions.measures import with_measures
from deskpulse.operators.cleaning import (
    clean_agents,
    clean_interactions,
    build_interaction_facts,
)
from deskpulse.schemas import AGENTS, INTERACTIONS
from tests.support import assert_same_rows, at, frame, interaction, collect_rows

raw_rows = st.lists(
    st.tuples(
        st.sampled_from(["i1", "i2", "", None]),
        st.sampled_from(["a", "a", "a", "B", None]),
        st.sampled_from(["c", "c", None]),
        st.sampled_from([at(), at(), at(seconds=0.5), None]),
        st.sampled_from([at(seconds=9), at(seconds=9), None]),
        st.sampled_from(["～", "😀", None]),
        st.sampled_from(["Pending", "Resolved", "Resolved ", "resolved", None]),
    ),
    min_size=8,
    max_size=60,
)
few_examples = hypothesis_settings(
    max_examples=15, deadline=None, database=None, derandomize=True
)


def deduplicate_by_min_row(rows: list[tuple]) -> list[tuple]:
    valid_rows = [row for row in rows if row[0] is not None and row[1] is not None]
    rows_desc = sorted(
        valid_rows, key=lambda row: [(cell is None, cell) for cell in row], reverse=True
    )
    return list({row[0]: row for row in rows_desc}.values())


@few_examples
@given(rows=raw_rows, partitions=st.integers(1, 5))
def test_deduplication_keeps_min_row_regardless_of_order_or_partitioning(
    spark, rows, partitions
):
    assert_same_rows(
        clean_interactions(frame(spark, rows).repartition(partitions)),
        deduplicate_by_min_row(rows),
    )


@few_examples
@given(rows=raw_rows, up_to=st.sampled_from(INTERACTIONS.names[:0:-1]))
def test_column_pruned_facts_match_full_row_deduplication(spark, rows, up_to):
    facts_df = build_interaction_facts(frame(spark, rows), up_to)
    assert_same_rows(
        facts_df,
        with_measures(frame(spark, deduplicate_by_min_row(rows))).select(
            facts_df.columns
        ),
    )


def test_deduplication_breaks_ties_by_resolution(spark):
    other_resolutions = {"before": "Pending", "after": "Unresolved", "missing": None}
    rows = [
        interaction(name, resolution=label)
        for name, other in other_resolutions.items()
        for label in ("Resolved", other)
    ]
    resolved_df = build_interaction_facts(frame(spark, rows)).select(
        "interaction_id", "resolved"
    )
    assert dict(collect_rows(resolved_df)) == {
        "before": False,
        "after": True,
        "missing": True,
    }


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = clean_interactions(
        spark.read.parquet(f"{awkward_dir}/interactions.parquet")
    )
    assert_same_rows(clean_interactions(cleaned_df), cleaned_df)


def test_null_names_are_filled_after_deduplication(spark):
    rows = [
        ("a1", None, "t1", None),
        ("a1", "Zed", "t2", None),
        ("a2", None, None, None),
        ("a3", "", "t1", None),
    ]
    assert_same_rows(
        clean_agents(frame(spark, rows, AGENTS)),
        [
            ("a1", "Zed", "t2", None),
            ("a2", "Unknown", None, None),
            ("a3", "", "t1", None),
        ],
    )
