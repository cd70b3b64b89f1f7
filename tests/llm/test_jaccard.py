import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from deskpulse.llm import jaccard
from deskpulse.llm.components import connected_components
from deskpulse.llm.jaccard import (
    jaccard_join,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    between_spaces,
    collect_sorted_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import LARGE_INPUT_SETTINGS, assert_same_rows, settings


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def build_shingle_sets(texts: list[str | None], shingle_size: int) -> list[set]:
    return [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(between_spaces, texts)
    ]


def brute_force_similar_pairs(
    shingle_sets: list[set], threshold_pct: int
) -> list[tuple]:
    return [
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]


def brute_force_clusters(
    texts: list[str | None], shingle_size: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    shingle_sets = build_shingle_sets(texts, shingle_size)
    edges = [
        pair[:2] for pair in brute_force_similar_pairs(shingle_sets, threshold_pct)
    ]
    return [
        (node, len(shingle_sets[node]), component_id)
        for node, component_id in find_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def numbers(start: int, stop: int) -> str:
    return " ".join(map(str, range(start, stop)))


def families() -> list[str | None]:
    """Generate near-duplicates sharing a passage, a chain of overlapping texts, threshold boundary pairs and edge cases."""
    rng = random.Random(0)
    passage = prose(rng, 60)
    texts = [f"{passage} {prose(rng, rng.randrange(2, 60))}" for _ in range(20)]
    for _ in range(100):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(4)))
    texts += [numbers(start, start + 50) for start in range(0, 60, 5)]
    texts += [
        numbers(1000, 1084),
        numbers(1000, 1104),
        numbers(2000, 2083),
        numbers(2000, 2104),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d",
        "A\tb  c\nd",
        "a b c d e",
        "a b c d e a b c d e",
    ]
    return rng.sample(texts, len(texts))


def crowded(seed: int) -> list[str]:
    """Generate texts from a small vocabulary, so every posting list spans many groups and few candidate pairs match."""
    rng = random.Random(seed)
    return [
        " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(1, 14)))
        for _ in range(300)
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("texts", "n_words", "least_pct"),
    [(families(), 5, 80), (families(), 3, 100), (crowded(1), 1, 60)],
    ids=["families", "equal sets", "crowded"],
)
def test_near_duplicate_groups_match_brute_force(spark, texts, n_words, least_pct):
    with settings(spark, LARGE_INPUT_SETTINGS):
        groups_df = find_near_duplicate_groups(
            documents(spark, texts), n_words, least_pct, fragment_bytes=50_000
        )
    assert_same_rows(groups_df, brute_force_clusters(texts, n_words, least_pct))


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("texts", "n_words", "least_pct"),
    [(families(), 5, 80), (crowded(1), 1, 60), ([], 5, 80)],
    ids=["families", "crowded", "no rows"],
)
def test_jaccard_join_finds_all_similar_pairs_of_distinct_sets(
    spark, monkeypatch, texts, n_words, least_pct
):
    monkeypatch.setattr(jaccard, "_HOLDERS_PER_BLOCK", 8)
    with settings(spark, LARGE_INPUT_SETTINGS):
        result = jaccard_join(
            with_conflicting_columns(documents(spark, texts), "class_id", "node"),
            n_words,
            least_pct,
        )
    shingle_sets = build_shingle_sets(texts, n_words)
    expected_members = [
        (doc_id, len(shingles), shingle_sets.index(shingles) if shingles else doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    class_ids = {class_id for *_, class_id in expected_members}
    assert_same_rows(result.members, expected_members)
    assert_same_rows(
        result.links,
        [
            pair
            for pair in brute_force_similar_pairs(shingle_sets, least_pct)
            if class_ids.issuperset(pair[:2])
        ],
    )


def test_large_group_needs_one_comparison_per_member(spark, monkeypatch):
    rng = random.Random(1)
    pair_counts = []
    original_overlaps = jaccard.overlaps
    base_text = prose(rng, 150)
    texts = [
        *(apply_random_edits(rng, base_text, 2) for _ in range(600)),
        *[base_text] * 600,
    ]

    def overlaps_spy(pairs_df, shingle_sets):
        pair_counts.append(pairs_df.count())
        return original_overlaps(pairs_df, shingle_sets)

    monkeypatch.setattr(jaccard, "overlaps", overlaps_spy)
    groups_df = find_near_duplicate_groups(documents(spark, texts))
    assert (
        groups_df.filter("component_id = 0").count() == 1200 and sum(pair_counts) < 700
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, "a b"),
        (2, "A B"),
        (2, "A B"),
        (2, "z"),
        (7, None),
        (8, None),
        (None, "c"),
        (9, "z"),
    ]
    rows = with_conflicting_columns(
        table(spark, "documents", rows), "component_id", "row", "count", "node"
    )
    deduplicated_df = drop_near_duplicates(rows)
    assert deduplicated_df.dtypes == rows.dtypes
    assert [row[:3] for row in collect_sorted_by_id(deduplicated_df)] == [
        (doc_id, text, "my component_id")
        for doc_id, text in [(2, "A B"), (7, None), (8, None), (9, "z")]
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(64), 64)
    edges = [*zip(chain, chain[1:]), *((299, leaf) for leaf in range(100, 200))]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(100)]
    expected = [
        (node, component_id)
        for node, component_id in find_connected_components(range(500), edges).items()
        if node != component_id
    ]
    edges_df = spark.range(1).select(
        F.inline(
            F.arrays_zip(
                *(F.lit(list(endpoints)) for endpoints in zip(*edges, (7, None)))
            )
        )
    )
    assert_same_rows(connected_components(edges_df, len(edges)), expected)
