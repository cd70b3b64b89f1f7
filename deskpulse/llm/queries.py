"""Queries that run each operator over a full stored corpus and return a compact, auditable result."""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import neighbours
from deskpulse.llm.corpus import Corpus, in_fold, text_or_empty
from deskpulse.llm.decontamination import find_contamination
from deskpulse.llm.jaccard import find_near_duplicate_groups
from deskpulse.llm.language_model import fit_language_model, score_texts
from deskpulse.llm.licenses import scan_licenses
from deskpulse.llm.packing import pack_documents
from deskpulse.llm.quality import fit_quality, score_quality
from deskpulse.llm.sharding import assign_shards, write_shards
from deskpulse.llm.tasks import releasing_shuffles
from deskpulse.llm.tokenizer import Encoder
from deskpulse.llm.toxicity import fit_toxicity, score_toxicity
from deskpulse.sources.tables import read_table
from deskpulse.sources.workspace import new_scratch_path, temporary_scratch

END_ID = 1

# (held-out fold, number of folds) for each model.
LANGUAGE_MODEL_FOLD = (2, 7)
TOXICITY_FOLD = (0, 5)
QUALITY_FOLD = (1, 3)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under maximum-entropy and unigram models fit on 6/7 of the corpus."""
    documents = Corpus(spark, data_dir).documents()
    held_out = in_fold(*LANGUAGE_MODEL_FOLD)
    model = fit_language_model(documents.filter(~held_out))
    return score_texts(documents.filter(held_out), model, with_training=True).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic span offsets, training on 4/5 of the labels."""
    corpus = Corpus(spark, data_dir)
    held_out = in_fold(*TOXICITY_FOLD)
    documents = corpus.documents()
    scores = score_toxicity(
        documents, fit_toxicity(documents, corpus.labels("toxic").filter(~held_out))
    )
    offsets = F.array_join(
        F.transform("spans", lambda span: F.concat_ws("-", span.start, span.end)), ","
    )
    return scores.select(
        *_prediction_columns(held_out), "toxic_words", offsets.alias("offsets")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, using an inverted multi-index."""
    embeddings = Corpus(spark, data_dir).embeddings()
    index = neighbours.build_index(embeddings)
    matches = neighbours.search(
        index,
        embeddings.filter(F.col("vec_id") % 100 == 0),
        neighbours.estimate_cells_for_recall(index),
    )
    return matches.withColumnRenamed("distance", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality, training on 2/3 of the labels."""
    corpus = Corpus(spark, data_dir)
    held_out = in_fold(*QUALITY_FOLD)
    documents = corpus.documents()
    model = fit_quality(documents, corpus.labels("quality").filter(~held_out))
    return score_quality(documents, model).select(*_prediction_columns(held_out))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage, and hash the matched item ids."""
    corpus = Corpus(spark, data_dir)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(corpus.documents(), corpus.benchmark()).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 over five-word shingles."""
    return find_near_duplicate_groups(Corpus(spark, data_dir).documents())


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence and all licences it mentions."""
    matches = scan_licenses(Corpus(spark, data_dir).documents())
    return matches.withColumn("licenses", F.array_join("licenses", ","))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents deterministically, write 16 shards balanced by row count, and return their manifest."""
    documents = Corpus(spark, data_dir).documents()
    output_path = new_scratch_path(spark, "shards")
    with temporary_scratch(spark), releasing_shuffles(spark):
        sharded_df = assign_shards(documents, n_shards=16)
        write_shards(sharded_df, output_path)
    return read_table(spark, output_path, sharded_df.schema).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        # Adding a shard would move most rows, so there is no stable assignment to report for a larger shard count.
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    return with_checksums(
        pack_documents(Corpus(spark, data_dir).documents(), Encoder.load(), END_ID)
    ).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 of each packed piece's token ids, encoded as little-endian int32, for readers to verify."""

    @F.arrow_udf("long")
    def compute_checksums(ids: pa.Array) -> pa.Array:
        values = ids.values.to_numpy().astype("<i4", copy=False)
        return pa.array(
            [
                zlib.crc32(values[start:end])
                for start, end in pairwise(ids.offsets.to_pylist())
            ],
            pa.int64(),
        )

    return pieces.select(
        "doc_id",
        "start",
        "length",
        compute_checksums("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _prediction_columns(held_out: Column) -> list[Column]:
    predicted = (F.col("score") >= 0.5).cast("int")
    return [
        F.col("doc_id"),
        held_out.alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]
