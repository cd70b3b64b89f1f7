import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deskpulse.llm.decontamination import (
    SearchConfig,
    remove_contamination,
    find_contamination,
)
from deskpulse.llm.fm_index import FmIndex, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    find_word_matches,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

symbol_lists = st.lists(st.integers(1, 4), max_size=150)


@settings(deadline=None)
@given(symbol_lists)
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None)
@given(
    symbol_lists,
    st.lists(st.integers(0, 9), min_size=1, max_size=3),
    st.integers(1, 20),
)
def test_search_and_locate_find_every_occurrence(symbols, pattern, sample_interval):
    index = FmIndex(np.array(symbols, np.int64), sample_interval)
    [first], [count] = index.search(np.array([[*pattern, 1]]), np.array([len(pattern)]))
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(first + np.arange(count))) == expected


def brute_force_contamination(
    text: str | None, items: list[tuple], window: int
) -> tuple:
    matches = find_word_matches(text)
    words = [match[0] for match in matches]
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = [match[0] for match in find_word_matches(item_text)]
        size = min(len(item_words), window)
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    span_starts, span_ends = (
        sorted(pos for pos in hit_positions if pos + step not in hit_positions)
        for step in (-1, 1)
    )
    spans = [
        (first, last + 1, matches[first].start(), matches[last].end())
        for first, last in zip(span_starts, span_ends)
    ]
    return len(words), len(hit_positions), sorted(matched_item_ids - {None}), spans


@pytest.mark.parametrize(
    "search",
    [
        SearchConfig(4),
        SearchConfig(4, shard_bytes=300),
        SearchConfig(4, block_bytes=150),
    ],
)
def test_find_contamination_matches_brute_force(spark, search):
    rng = random.Random(0)

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "b", "ç", "d1"]) + rng.choice([" ", ", ", "\n"])
            for _ in range(n_words)
        )

    items = [
        *enumerate(generate_text(size) for size in (3, 4, 5, 9, 9)),
        (4, "byte and"),
        (None, "one"),
        (7, None),
    ]
    items += [
        items[1],
        (8, "..."),
        (9, items[1][1]),
        (10, "and again and again and"),
        (11, "école"),
        (12, "unseen"),
    ]
    texts = [*(generate_text(rng.randrange(40)) for _ in range(60)), *EDGE_CASE_TEXTS]
    rows = collect_sorted_by_id(
        find_contamination(
            documents(spark, texts), table(spark, "benchmark", items), search
        )
    )
    assert [tuple(row)[1:] for row in rows] == [
        brute_force_contamination(text, items, 4) for text in texts
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    documents_df = documents(spark, ["green red green"] * 2, partitions=1)
    result_df = find_contamination(
        documents_df, table(spark, "benchmark", [(1, "green green")])
    )
    assert [row.n_hit for row in result_df.collect()] == [0, 0]


def test_remove_contamination_changes_only_contaminated_texts(spark):
    rows = [
        (1, "Thé quiz: WHAT is two, plus two? Rest. what is two plus two"),
        (2, "What is two plus two?"),
    ]
    rows += [(3, "What is three?"), (3, "What is three?"), (4, None), (None, "")]
    rows = with_conflicting_columns(
        table(spark, "documents", rows).withColumn("n_chars", F.lit(-1).cast("long")),
        "cut",
        "length",
    )
    cleaned_df = remove_contamination(
        rows,
        table(spark, "benchmark", [(1, "what is two plus two")]),
        length_column="n_chars",
    )
    assert get_physical_plan(cleaned_df).count("ArrowEvalPython") == 1
    first_row, *other_rows = collect_sorted_by_id(cleaned_df)
    assert cleaned_df.dtypes == rows.dtypes and (first_row.text, first_row.n_chars) == (
        "Thé quiz: ? Rest. ",
        18,
    )
    assert other_rows == collect_sorted_by_id(rows)[2:]


def test_empty_benchmark_yields_no_matches(spark):
    (row,) = find_contamination(
        documents(spark, ["some words"]), table(spark, "benchmark", [])
    ).collect()
    assert tuple(row) == (0, 2, 0, [], [])


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "search",
    [SearchConfig(window=4), SearchConfig(window=4, block_bytes=20)],
    ids=["one block", "blocks"],
)
def test_removes_matches_created_by_earlier_removals(spark, search):
    benchmark_df = table(spark, "benchmark", [(1, "a b c d"), (2, "x y")])
    texts = [
        "keep a b x y c d this",
        "keep x a b x y c d y",
        "a b x y c d",
        "a b x y",
        "c d stays",
        None,
    ]
    documents_df = documents(spark, texts).selectExpr("*", "length(text) AS n_chars")
    cleaned_df = remove_contamination(
        documents_df, benchmark_df, search, length_column="n_chars"
    )
    expected = [
        (0, "keep  this", 10),
        (1, "keep ", 5),
        (3, "a b ", 4),
        (4, "c d stays", 9),
        (5, None, None),
    ]
    assert [tuple(row) for row in collect_sorted_by_id(cleaned_df)] == expected
