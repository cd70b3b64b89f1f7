from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from deskpulse.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, settings

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_inverse_round_trips(size):
    permutation = Permutation(size, seed=-3)
    indices = np.arange(size)
    assert np.array_equal(np.sort(permutation(indices)), indices)
    assert np.array_equal(permutation.inverse(permutation(indices)), indices)


def test_permutation_supports_random_access_over_trillions_of_indices():
    permutation = Permutation(5 * 10**12)
    indices = np.array([0, 1, 5 * 10**12 - 1])
    assert np.array_equal(permutation.inverse(permutation(indices)), indices)
    with pytest.raises(ValueError):
        permutation(indices + 1)


def test_permutation_is_uncorrelated_across_adjacent_indices_and_seeds():
    indices = np.arange(20_000)
    positions = Permutation(20_000)(indices)
    for other_positions in (
        indices,
        np.roll(positions, 1),
        Permutation(20_000, seed=1)(indices),
    ):
        assert abs(np.corrcoef(positions, other_positions)[0, 1]) < 0.03


def test_shard_and_slot_are_derived_from_key_rank(spark):
    with settings(spark, NO_COALESCE_SETTINGS):
        rows = collect_sorted_by_id(
            assign_shards(
                table(spark, "documents", [(7 * n - 99, "") for n in range(500)], 5),
                16,
                seed=4,
            )
        )
    positions = Permutation(500, seed=4)(np.arange(500))
    assert [(row.slot, row.shard) for row in rows] == [
        divmod(pos, 16) for pos in positions
    ]


def test_edge_case_rows_get_unique_slots_regardless_of_partitioning(spark):
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(3, "same")] * 40,
        *((None, str(i)) for i in range(10)),
    ]
    with settings(spark, NO_COALESCE_SETTINGS):
        baseline_df, repartitioned_df = (
            assign_shards(
                with_conflicting_columns(
                    table(spark, "documents", rows, n_partitions),
                    "SHARD",
                    "position",
                    "key",
                ),
                4,
            )
            for rows, n_partitions in ((edge_case_rows, 1), (edge_case_rows[::-1], 6))
        )
    assert_same_rows(baseline_df, repartitioned_df)
    assert_same_rows(
        baseline_df.select("doc_id", "text", "position"),
        [(*row, "my position") for row in edge_case_rows],
    )
    assert_same_rows(
        baseline_df.select("slot", "shard"),
        [divmod(pos, 4) for pos in range(len(edge_case_rows))],
    )


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    with settings(spark, NO_COALESCE_SETTINGS):
        write_shards(
            assign_shards(documents(spark, ["text"] * 101), 2), f"{tmp_path}/shards"
        )
    rows_per_shard = Counter()
    for file in sorted(tmp_path.glob("shards/shard=*/*.parquet")):
        for slot in pq.read_table(file)["slot"].to_pylist():
            assert slot == rows_per_shard[file.parent.name]
            rows_per_shard[file.parent.name] += 1
    assert rows_per_shard == {"shard=0": 51, "shard=1": 50}
