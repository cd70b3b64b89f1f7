import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deskpulse.llm.packing import assemble_sequences, pack_documents
from deskpulse.llm.tokenizer import Encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows

END, PAD = 50256, 0

FRAGMENTS = [
    *"ab1.' \n\t\r\x0b\x1c\x85\u00a0\u2003\u2028\u3000éß日🙂",
    "'s",
    "'ll",
    "the",
    "  ",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_distinct_words_equals_encoding_whole_texts(encoder, tokenizer, texts):
    [(ids, counts)] = encoder.encode(pa.array(texts), END)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, END] for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected


def test_other_tokenizer_types_fall_back_to_whole_text_encoding(encoder):
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    [(ids, counts)] = Encoder.load(path).encode(pa.array(["Two  Words", ""]), 7)
    assert ids.tolist() == [
        *Tokenizer.from_file(path).encode("Two  Words", add_special_tokens=False).ids,
        7,
        7,
    ]
    assert counts.tolist() == [len(ids) - 1, 1]


def test_documents_round_trip_through_packed_sequences(spark, encoder, tokenizer):
    rng = random.Random(0)
    texts = [*(prose(rng, rng.randrange(300)) for _ in range(40)), *EDGE_CASE_TEXTS]
    pieces_df = pack_documents(
        documents(spark, texts, 5), encoder, END, sequence_length=256
    )
    sequences = (
        assemble_sequences(pieces_df, PAD, sequence_length=256)
        .orderBy("sequence_id")
        .collect()
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(pieces_df)

    tokens_by_doc = {doc_id: [] for doc_id in range(len(texts))}
    for sequence_id, sequence in enumerate(sequences):
        offset = 0
        for piece in sequence.boundaries:
            assert (piece.offset, piece.start) == (
                offset,
                len(tokens_by_doc[piece.doc_id]),
            ) and piece.length > 0
            tokens_by_doc[piece.doc_id] += sequence.ids[offset : offset + piece.length]
            offset += piece.length
        assert sequence.sequence_id == sequence_id and sequence.ids[offset:] == [
            PAD
        ] * (256 - offset)
        assert offset == 256 or sequence is sequences[-1]
    assert [
        (tokenizer.decode(ids[:-1]), ids[-1]) for ids in tokens_by_doc.values()
    ] == [(text or "", END) for text in texts]


def test_doc_ids_are_preserved_across_batch_slices(spark, encoder):
    texts = ["", "a" + " a" * 600_000, "", " b" * 300_000, " c" * 300_000, "d"]
    pieces_df = pack_documents(
        documents(spark, texts, 1), encoder, END, sequence_length=2**20
    ).filter("start = 0")
    actual = sorted(
        collect_rows(pieces_df.selectExpr("doc_id", "doc_tokens", "ids[0]"))
    )
    assert [row[1:] for row in actual] == [
        (1, END),
        (600_002, 64),
        (1, END),
        (300_001, 275),
        (300_001, 269),
        (2, 67),
    ]


def test_packs_duplicate_rows_that_exactly_fill_sequences(spark, encoder):
    documents_df = with_conflicting_columns(
        table(spark, "documents", [(None, "a b c")] * 3), "position", "ids", "offset"
    )
    pieces_df = pack_documents(documents_df, encoder, 100_000, sequence_length=4)
    assert sorted(collect_rows(pieces_df)) == [
        (sequence_id, 0, None, 0, 4, 4, [64, 275, 269, 100_000])
        for sequence_id in range(3)
    ]
