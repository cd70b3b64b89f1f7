"""Test the queries on stored corpora against SQL and brute-force references, and on empty input."""

import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pandas as pd
import pytest

from deskpulse.llm import queries, sql
from deskpulse.llm.__main__ import main
from tests.llm.support import EDGE_CASE_TEXTS, SCHEMAS, write_corpus
from tests.support import assert_same_rows, collect_rows

EXPECTED_SCHEMAS = {
    queries.language_model_scores: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
    "train_tokens bigint, base_score double, score double, perplexity double",
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int, toxic_words double, "
    "offsets string",
    queries.nearest_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.benchmark_contamination: "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, "
    "items_sha256 string, contaminated boolean",
    queries.near_duplicates: "doc_id bigint, n_shingles bigint, component_id bigint",
    queries.document_licenses: "doc_id bigint, license string, dice double, licenses string",
    queries.document_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
    "grown_shard int",
    queries.packed_pieces: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint",
}

SQL_DEFINITIONS = {
    queries.language_model_scores: sql.UNIGRAM_SCORES,
    queries.benchmark_contamination: sql.BENCHMARK_CONTAMINATION,
    queries.near_duplicates: sql.NEAR_DUPLICATES,
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    items = [(10, "ONE"), (9, "one"), (3, None), (4, "byte and under")]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=enumerate(EDGE_CASE_TEXTS[:-1] * 3),
        benchmark=items,
    )


def assert_matches_sql(spark, query, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        ids = [
            str(doc_id)
            for (doc_id,) in conn.sql("SELECT doc_id FROM documents").fetchall()
        ]
        conn.register(
            "checksums",
            pd.DataFrame(
                {"id": ids, "crc": [zlib.crc32(id_str.encode()) for id_str in ids]}
            ),
        )
        conn.execute(
            "CREATE MACRO crc32(text) AS (SELECT crc FROM checksums WHERE id = text)"
        )
        expected = conn.sql(SQL_DEFINITIONS[query]).to_arrow_table()
    assert_same_rows(query(spark, data_dir).select(expected.column_names), expected)


@pytest.mark.side_by_side
@pytest.mark.parametrize("query", SQL_DEFINITIONS)
def test_matches_sql_on_realistic_corpus(spark, sample_dir, query):
    assert_matches_sql(spark, query, sample_dir)


@pytest.mark.side_by_side
@pytest.mark.parametrize("query", SQL_DEFINITIONS)
def test_matches_sql_on_edge_case_texts(spark, odd_dir, query):
    assert_matches_sql(spark, query, odd_dir)


@pytest.mark.side_by_side
@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_corpus_returns_empty_result_with_expected_schema(
    spark, encoder, tmp_path, query
):
    (corpus_dir := tmp_path / query.__name__).mkdir()
    result_df = query(spark, write_corpus(corpus_dir))
    assert (
        ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[query]
        and result_df.collect() == []
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_are_accurate_on_held_out_data_without_label_leakage(
    spark, sample_dir, tmp_path, query, label
):
    scores_df = query(spark, sample_dir)
    labelled_pdf = (
        scores_df.toArrow()
        .to_pandas()
        .merge(pd.read_parquet(f"{sample_dir}/labels.parquet"))
    )
    assert (labelled_pdf.predicted == labelled_pdf[label])[
        labelled_pdf.held_out
    ].mean() > 0.95

    labelled_pdf.loc[labelled_pdf.held_out, label] = 1 - labelled_pdf[label]
    (corpus_dir := tmp_path / label).mkdir()
    labelled_pdf[["doc_id", label]].to_parquet(corpus_dir / "labels.parquet")
    (corpus_dir / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_same_rows(query(spark, str(corpus_dir)), scores_df)


def test_nearest_neighbours_meets_target_recall(spark, sample_dir):
    embeddings = (
        pd.read_parquet(f"{sample_dir}/embeddings.parquet")
        .set_index("vec_id")
        .embedding
    )
    result_pdf = queries.nearest_neighbours(spark, sample_dir).toArrow().to_pandas()
    hits = []
    for query_id in embeddings.index[embeddings.index % 100 == 0]:
        distances = pd.Series(
            np.linalg.norm(
                np.stack(embeddings) - embeddings[query_id].astype(float), axis=1
            ),
            embeddings.index,
        )
        neighbours_pdf = result_pdf[result_pdf.query_id == query_id]
        assert neighbours_pdf.score.tolist() == pytest.approx(
            distances[neighbours_pdf.vec_id].tolist(), rel=1e-12
        )
        hits += [
            vec_id in neighbours_pdf.vec_id.values
            for vec_id in distances.drop(query_id).nsmallest(10).index
        ]
    assert np.mean(hits) >= 0.9


def test_cli_writes_manifest_with_utf8_sizes_and_checksums(spark, odd_dir, tmp_path):
    encoded_texts = [(text or "").encode() for text in EDGE_CASE_TEXTS[:-1] * 3]
    main(["document_shards", odd_dir, f"{tmp_path}/manifest"])
    manifest_df = spark.read.parquet(f"{tmp_path}/manifest").select(
        "doc_id", "size", "text_crc32"
    )
    assert_same_rows(
        manifest_df,
        [
            (doc_id, len(text) + 1, zlib.crc32(text))
            for doc_id, text in enumerate(encoded_texts)
        ],
    )


def test_manifest_is_read_from_shard_files_containing_texts(spark, odd_dir):
    manifest_df = queries.document_shards(spark, odd_dir)
    files = manifest_df.inputFiles()
    assert files and all("/shard=" in file for file in files)
    shards_df = spark.read.parquet(*files).selectExpr(
        "doc_id",
        "text",
        "int(regexp_extract(_metadata.file_path, '/shard=([0-9]+)/')) AS shard",
        "slot",
    )
    texts = EDGE_CASE_TEXTS[:-1] * 3
    assert_same_rows(shards_df.select("doc_id", "text"), list(enumerate(texts)))
    assert_same_rows(
        shards_df.drop("text"), manifest_df.select("doc_id", "shard", "slot")
    )


def test_piece_checksums_cover_each_token_exactly_once(spark, odd_dir, tokenizer):
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in EDGE_CASE_TEXTS[:-1]
    ] * 3
    pieces = sorted(collect_rows(queries.packed_pieces(spark, odd_dir)))
    covered_counts = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, _, offset in pieces:
        assert (start, doc_tokens) == (
            covered_counts[doc_id],
            len(token_ids[doc_id]),
        ) and offset + length <= 2048
        assert checksum == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4")
        )
        covered_counts[doc_id] += length
    assert list(covered_counts.values()) == list(map(len, token_ids))
