import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskpulse.llm.tasks import slice_by_bytes, sum_over_texts
from deskpulse.llm.words import NON_WHITESPACE_TABLE, ALPHANUMERIC_TABLE, Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    between_spaces,
    documents,
    find_word_matches,
)

text_lists = st.lists(
    st.text(st.sampled_from("aAbZé日🙂 \n\x0b\x00.-\u00a0"), max_size=40), max_size=6
)


@settings(deadline=None)
@given(text_lists)
def test_tokenization_matches_regex_reference(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], ALPHANUMERIC_TABLE)
    word_indices = np.arange(len(words))
    actual = list(zip(words.owners, *words.characters(word_indices, word_indices)))
    assert actual == [
        (text_index, *word.span())
        for text_index, text in enumerate(texts)
        for word in find_word_matches(text)
    ]


def test_hashes_are_equal_iff_words_are_equal():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(
            "a" * length + suffix
            for length in range(80)
            for suffix in ("", "B", "b", "\x00")
        ),
    ]
    expected = [word for text in texts for word in between_spaces(text)]
    hashes = Words.of(pa.array(texts), NON_WHITESPACE_TABLE).hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_runs_of_flagged_words_do_not_cross_text_boundaries():
    words = Words.of(pa.array(["a b c", "", "d e"]), ALPHANUMERIC_TABLE)
    assert np.array(words.runs(np.array([1, 0, 1, 1, 1], bool))).T.tolist() == [
        [0, 0],
        [2, 2],
        [3, 4],
    ]


def test_slices_cover_each_text_once_and_isolate_oversized_texts():
    texts = pa.array(["aa", "bb", "c" * 9, "", "dddd", "e"])
    assert [(chunk.start, chunk.stop) for chunk in slice_by_bytes(texts, 4)] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


@pytest.mark.parametrize("one_level_bytes", [0, 2**40])
def test_sums_cover_all_partitions_and_stripes(spark, monkeypatch, one_level_bytes):
    monkeypatch.setattr("deskpulse.llm.tasks._ONE_LEVEL_BYTES", one_level_bytes)
    monkeypatch.setattr("deskpulse.llm.tasks._FAN_IN", 2)

    def update_length_histogram(texts, totals):
        np.add.at(totals, [len(text) for text in texts.to_pylist()], 1)

    totals = sum_over_texts(
        documents(spark, [None, "ab", "cd", "x" * 70_000], 5),
        update_length_histogram,
        (70_001,),
        np.int64,
    )
    assert {int(length): totals[length] for length in np.flatnonzero(totals)} == {
        0: 1,
        2: 2,
        70_000: 1,
    }
