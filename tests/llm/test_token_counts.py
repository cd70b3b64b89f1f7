import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from deskpulse.llm.token_counts import count_tokens
from tests.support import assert_same_rows

EOS_TOKEN_ID = 258

FILES = {
    "plain.bin": [5, 6, EOS_TOKEN_ID, 7, EOS_TOKEN_ID],
    "empty documents 100%.bin": [
        EOS_TOKEN_ID,
        EOS_TOKEN_ID,
        9,
        EOS_TOKEN_ID,
        EOS_TOKEN_ID,
    ],
    "cut off é#1.bin": [1, EOS_TOKEN_ID, 2, 3],
    "no-separator.bin": [4] * 23,
    "nothing.bin": [],
    # The EOS byte pattern appears across the boundary between the first two token IDs.
    "lookalike.bin": [0x0200, 0x0001, EOS_TOKEN_ID],
    "random.bin": np.random.default_rng(0)
    .choice([EOS_TOKEN_ID, *range(20)], 500)
    .tolist(),
}


def split_documents_sequentially(file_name: str, token_ids: list[int]) -> list[tuple]:
    rows, start = [], 0
    for position, token in enumerate(token_ids):
        if token == EOS_TOKEN_ID:
            rows.append((file_name, len(rows), start, position - start, True))
            start = position + 1
    return rows + [(file_name, len(rows), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 3), (">u4", 7), ("<u2", 2**22)]
)
def test_token_counts_are_independent_of_block_size(
    spark, tmp_path, dtype, block_tokens
):
    for name, token_ids in FILES.items():
        np.array(token_ids, dtype).tofile(tmp_path / name)
    counts_df = count_tokens(spark, str(tmp_path), EOS_TOKEN_ID, dtype, block_tokens)
    expected = [
        row
        for name, token_ids in FILES.items()
        for row in split_documents_sequentially(name, token_ids)
    ]
    assert_same_rows(
        counts_df.withColumn("file", F.substring_index("file", "/", -1)), expected
    )


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), EOS_TOKEN_ID).collect() == []


def test_truncated_token_id_raises(spark, tmp_path):
    (tmp_path / "torn.bin").write_bytes(b"\x01\x00\x02")
    with pytest.raises(PythonException, match="middle of an id"):
        count_tokens(spark, str(tmp_path), EOS_TOKEN_ID)


def test_eos_token_id_outside_dtype_range_raises(spark, tmp_path):
    with pytest.raises(ValueError):
        count_tokens(spark, str(tmp_path), 70_000)
