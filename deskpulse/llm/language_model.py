"""A hashed maximum-entropy language model with a class-factored (hierarchical) softmax.

Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. Each training token has its own
output id; out-of-vocabulary (OOV) tokens share ids based on their suffix. Outputs are grouped recursively into a tree
of classes with a single root, so that no softmax has to span a large vocabulary:

    P(token | context) = P(class | context) * P(subclass | class, context) * ... * P(token | its class, context).

Each factor is a softmax. Its logits start at the log of exact add-one counts, and each n-gram or skip-gram feature of
the context adds one hashed row of weights. The classes and the weights grow with the vocabulary, and are broadcast.
Frequent tokens are looked up locally in each task, and rare tokens in a distributed table.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.corpus import text_or_empty
from deskpulse.llm.prefix_sums import to_global_prefix_sums
from deskpulse.llm.tasks import (
    add_rows,
    aligned_zeros,
    lengths_to_offsets,
    map_batches,
    apply_text_udf,
    records,
    releasing_shuffles,
    slice_by_bytes,
    spread,
    summed_stripes,
    take_rows,
)
from deskpulse.llm.words import (
    NON_WHITESPACE_TABLE,
    GOLDEN_RATIO_64,
    Words,
    mix64,
    get_utf8_buffers,
)
from deskpulse.session import temporary_settings
from deskpulse.sources.tables import read_table, write_partitioned
from deskpulse.sources.workspace import (
    keeping_latest,
    new_scratch_path,
    temporary_scratch,
    write_with_metrics,
)

# Backward token offsets of each context feature: the bigram, the trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

_END_TOKEN = 0
_SHARED_OUTPUTS = 256
_COUNTING_BYTES = 32 * 2**20
_MIN_HASH_BITS = 14

# Weight row indices are computed in large batches, and logits in smaller chunks that fit in the CPU cache.
_FACTORS_AT_ONCE = 2**18
_SOFTMAXES_AT_ONCE = 2**11

# `monotonically_increasing_id` stores the row number within a partition in its lowest 33 bits.
_ROWS_PER_PARTITION = 2**33

# Rare token lookups are batched per block of texts, against a table split into hash buckets.
_TEXTS_PER_BLOCK = 2**13
_TOKENS_PER_BUCKET = 2**18
_ENTRY_DTYPE = np.dtype(
    [("token", np.int64), ("count", np.int64), ("output", np.int32)]
)

# Each task loads all weights and emits a sum per weight, so it needs enough tokens to amortize that overhead.
# Observed counts are cheaper per token than expected counts.
_TOKENS_PER_WEIGHT = {"expected": 0.5, "observed": 2}

# float32 counts are only exact up to 2**24.
_MAX_TOKENS_PER_TASK = 2**24

_DAMPING, _PRIOR_COUNT = 0.6, 2.0

# Keep Arrow batches small: each is held off-heap twice (JVM and Python) and is processed in slices anyway.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**20)}

_LOOKUP_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, outputs binary, rare binary"
)
_SCORE_SCHEMA = "n_tokens long, n_known long, log_counts double, score double"
_UPDATE_SCHEMA = "start long, curvature binary, change binary"


@dataclass(frozen=True)
class FrequentTokens:
    """The vocabulary for task-local lookups: frequent tokens in output id order, with their log counts."""

    tokens: pd.Index
    log_counts: np.ndarray

    def __len__(self) -> int:
        return len(self.tokens)

    def outputs(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's output id and rank. Tokens that aren't frequent get their OOV output id and rank -1."""
        ranks = self.tokens.get_indexer(tokens)
        return (
            np.where(
                ranks >= 0, ranks + _SHARED_OUTPUTS, tokens & (_SHARED_OUTPUTS - 1)
            ),
            ranks,
        )

    def look_up(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's count statistics, packed int32 output ids and the rare tokens that still need a lookup."""
        tokens, lengths = tokenize(texts)
        outputs, ranks = self.outputs(tokens)
        starts = lengths_to_offsets(lengths)[:-1]
        is_rare = ranks < 0
        n_rare = np.add.reduceat(is_rare, starts, dtype=np.int64)
        return records(
            n_tokens=lengths,
            n_known=lengths - n_rare,
            log_counts=np.add.reduceat(self.log_counts[ranks], starts),
            outputs=_pack_runs(outputs.astype(np.int32), lengths),
            rare=_pack_runs(tokens[is_rare], n_rare),
        )


@dataclass(frozen=True)
class Network:
    """The model parameters that are broadcast to tasks.

    `log_masses` has one row per class and one column per child. `seats` holds the flat index into `log_masses` of each
    output, followed by that of each class except the last, which is the root.
    """

    frequent: FrequentTokens
    seats: np.ndarray
    log_masses: np.ndarray
    weights: np.ndarray

    def __setstate__(self, state: dict) -> None:
        """Align the arrays when unpickling, since fetching their rows from memory dominates task time."""
        for name in "log_masses", "weights":
            aligned = aligned_zeros(state[name].shape, state[name].dtype)
            aligned[:] = state[name]
            state[name] = aligned
        self.__dict__.update(state)

    @property
    def n_outputs(self) -> int:
        return len(self.seats) - len(self.log_masses) + 1

    @cached_property
    def is_trained(self) -> bool:
        """Whether any weight is nonzero. The result is cached, so only use it on copies that won't be updated."""
        return any(table.any() for table in self.weights)

    @cached_property
    def shares(self) -> np.ndarray:
        """Each child's prior probability within its class, which holds for any context while all weights are zero."""
        masses = np.exp(self.log_masses)
        return np.divide(masses, np.einsum("ij->i", masses)[:, None], out=masses)

    def factors(self, outputs: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Yield batches of softmax factors as (token positions, weight row indices, classes, target child indices)."""
        _, n_rows, width = self.weights.shape
        context_hashes = _hash_contexts(outputs, lengths)
        positions = np.arange(len(outputs))
        nodes = outputs
        while len(positions):
            slots = self.seats.take(nodes).astype(np.uint32, copy=False)
            classes = slots // width
            targets = slots - classes * width
            for start in range(0, len(positions), _FACTORS_AT_ONCE):
                batch = slice(start, start + _FACTORS_AT_ONCE)
                rows = context_hashes.take(positions[batch], axis=1)
                rows += classes[batch]
                rows &= n_rows - 1
                yield positions[batch], rows, classes[batch], targets[batch]
            non_root = np.flatnonzero(classes < len(self.log_masses) - 1)
            positions = positions.take(non_root)
            nodes = classes.take(non_root) + self.n_outputs

    def runs(self, outputs: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Split the batches from `factors` into cache-sized chunks."""
        for positions, rows, classes, targets in self.factors(outputs, lengths):
            for start in range(0, len(positions), _SOFTMAXES_AT_ONCE):
                chunk = slice(start, start + _SOFTMAXES_AT_ONCE)
                yield positions[chunk], rows[:, chunk].astype(np.intp), classes[
                    chunk
                ], targets[chunk]

    def odds(self, outputs: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Yield the chunks from `runs` with each class replaced by its exponentiated logits.

        The buffer is reused, so each chunk overwrites the previous one.
        """
        logits_buffer, weights_buffer = aligned_zeros(
            (2, _SOFTMAXES_AT_ONCE, self.weights.shape[2]), np.float32
        )
        for positions, rows, classes, targets in self.runs(outputs, lengths):
            logits = take_rows(self.log_masses, classes, logits_buffer)
            for table, feature_rows in zip(self.weights, rows):
                logits += take_rows(table, feature_rows, weights_buffer)
            yield positions, rows, np.exp(logits, out=logits), targets

    def softmaxes(self, outputs: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Yield the chunks from `odds`, normalized to probabilities over each class's children."""
        if not self.is_trained:
            for positions, rows, classes, targets in self.runs(outputs, lengths):
                yield positions, rows, self.shares.take(classes, axis=0), targets
            return
        for positions, rows, scores, targets in self.odds(outputs, lengths):
            scores /= np.einsum("ij->i", scores)[:, None]
            yield positions, rows, scores, targets

    def add_observed(self, encoded: pa.RecordBatch, totals: np.ndarray) -> None:
        """Add the observed count of each weight's (context, child) pair to `totals` in place."""
        width = self.weights.shape[2]
        index_dtype = np.min_scalar_type(totals[0].size)
        for outputs, lengths in _decode_slices(encoded):
            for _, rows, _, targets in self.factors(outputs, lengths):
                for sums, feature_rows in zip(totals, rows):
                    np.add.at(
                        sums.ravel(),
                        np.sort(feature_rows.astype(index_dtype) * width + targets),
                        np.float32(1),
                    )

    def add_expected(self, encoded: pa.RecordBatch, totals: np.ndarray) -> None:
        """Add the model's expected count of each weight's (context, child) pair to `totals` in place."""
        for outputs, lengths in _decode_slices(encoded):
            for _, rows, probabilities, _ in self.softmaxes(outputs, lengths):
                for sums, feature_rows in zip(totals, rows):
                    add_rows(sums, feature_rows, probabilities)

    def scores(self, encoded: pa.RecordBatch) -> np.ndarray:
        """Return the log10 probability of each text."""
        scores = [np.empty(0)]
        for outputs, lengths in _decode_slices(encoded):
            token_probs = np.ones(len(outputs))
            for positions, _, exp_logits, targets in self.odds(outputs, lengths):
                token_probs[positions] *= exp_logits.take(
                    np.arange(0, exp_logits.size, exp_logits.shape[1]) + targets
                ) / np.einsum("ij->i", exp_logits)
            scores.append(
                np.add.reduceat(np.log10(token_probs), lengths_to_offsets(lengths)[:-1])
            )
        return np.concatenate(scores)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model and its materialized tables.

    `rare_counts` holds the rare training tokens with their counts and output ids. `training` holds the encoded
    training texts.
    """

    network: Network
    rare_counts: DataFrame
    training: DataFrame
    n_tokens: int
    n_distinct: int


def fit_language_model(
    documents: DataFrame,
    steps: int = 4,
    width: int = 32,
    hash_bits: int | None = None,
    most_frequent: int = 2**21,
) -> LanguageModel:
    """Build the vocabulary from `documents`, then train for one epoch in `steps` synchronous gradient updates.

    Each class has `width` children, and the number of classes grows with the vocabulary. Each feature has 2^`hash_bits`
    weight rows, by default at least one per class. A token is frequent if it makes up at least 1 / `most_frequent` of
    the corpus; this only determines how it is looked up and does not affect the model. Null texts are treated as empty,
    and duplicate rows count each time. Empty input gives an empty vocabulary and a uniform distribution over outputs.
    """
    if width**2 <= _SHARED_OUTPUTS:
        raise ValueError(f"width must be above {math.isqrt(_SHARED_OUTPUTS)}")
    spark = documents.sparkSession
    texts = spread(documents.select("doc_id", text_or_empty()))
    with releasing_shuffles(spark):
        counts, metrics = write_with_metrics(
            map_batches(texts.select("text"), _count_tokens, "token long, count long")
            .groupBy("token")
            .agg(F.sum("count").alias("count")),
            new_scratch_path(spark, "token-counts"),
            n_tokens=F.zeroifnull(F.sum("count")),
            n_distinct=F.count("*"),
        )
        is_frequent = F.col("count") >= math.ceil(metrics["n_tokens"] / most_frequent)
        network = _init_network(
            counts.where(is_frequent), counts.where(~is_frequent), width, hash_bits
        )
        rare_counts = _with_outputs(counts.where(~is_frequent), network.frequent)
        training = _encode_training_steps(
            texts, network.frequent, rare_counts, metrics["n_distinct"], max(steps, 1)
        )

        curvature = spark.createDataFrame([], "start long, curvature binary").limit(0)
        with keeping_latest(spark, "updates") as checkpoint:
            for step in range(steps):
                minibatch = training.where(F.col("step") == step)
                curvature = _train_step(
                    minibatch,
                    metrics["n_tokens"] // steps,
                    network,
                    curvature,
                    checkpoint,
                )
    return LanguageModel(network, rare_counts, training.drop("step"), **metrics)


def score_texts(
    documents: DataFrame, model: LanguageModel, with_training: bool = False
) -> DataFrame:
    """Return doc_id, n_tokens, n_known (tokens seen in training), base_score, score and perplexity for every row.

    `score` is the log10 probability of the whole text under the model, and `base_score` under an add-one unigram
    baseline. A null or empty text contains only the end token. Rows with null or duplicate ids are scored
    independently, other columns are ignored, and empty input returns an empty result.

    `with_training` also returns a row for each training text. This is cheaper than passing those texts again, since
    they are already encoded.
    """
    broadcast_network = documents.sparkSession.sparkContext.broadcast(model.network)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns(["outputs", "rare"]).append_column(
                "score", pa.array(broadcast_network.value.scores(batch))
            )

    encoded = _encode_documents(
        spread(documents), model.network.frequent, model.rare_counts, model.n_distinct
    )
    if with_training:
        encoded = model.training.unionByName(encoded)
    schema = (
        f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, {_SCORE_SCHEMA}"
    )
    base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(
        model.n_tokens + model.n_distinct + 1
    )
    return (
        map_batches(encoded, score_batches, schema)
        .select(
            "doc_id", "n_tokens", "n_known", base_score.alias("base_score"), "score"
        )
        .withColumn("perplexity", F.pow(10, -F.col("score") / F.col("n_tokens")))
    )


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes and each text's token count. A hash's lowest bits depend only on the word's suffix."""
    words = Words.of(texts, NON_WHITESPACE_TABLE)
    hashes = words.hashes().view(np.int64)
    suffix_hashes = words.suffix_hashes(2).view(np.int64)
    tokens = (hashes & -_SHARED_OUTPUTS) | (suffix_hashes & (_SHARED_OUTPUTS - 1))
    return np.insert(tokens, words.bounds[1:], _END_TOKEN), words.counts + 1


def _hash_contexts(outputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each token's preceding output ids for each of `FEATURES`. Ids are offset by 1 so 0 can pad a text's start."""
    starts = lengths_to_offsets(lengths)[:-1]

    def lag(values: np.ndarray, offset: int, fill_value: np.uint64) -> np.ndarray:
        shifted = np.roll(values, offset)
        for pos in range(offset):
            shifted[starts[lengths > pos] + pos] = fill_value
        return shifted

    codes = outputs.astype(np.uint64) + (GOLDEN_RATIO_64 + 1)
    unigram_hashes = mix64(codes)
    padding_hash = mix64(np.array([GOLDEN_RATIO_64]))[0]
    context_hashes = np.empty((len(FEATURES), len(outputs)), np.uint32)
    for feature_index, (first_offset, *other_offsets) in enumerate(FEATURES):
        hashes = lag(unigram_hashes, first_offset, padding_hash)
        for offset in other_offsets:
            hashes = mix64(hashes + lag(codes, offset, GOLDEN_RATIO_64))
        np.right_shift(hashes, 32, out=context_hashes[feature_index], casting="unsafe")
    return context_hashes


def _pack_runs(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split `values` into runs of the given `lengths` and pack each as one binary value, which Spark copies in bulk."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def _unpack_runs(
    runs: pa.Array, dtype: type | np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Invert `_pack_runs`, returning the flat values and the run lengths."""
    data, offsets = get_utf8_buffers(runs)
    return np.frombuffer(data, dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in slice_by_bytes(batch["text"], _COUNTING_BYTES):
            texts = batch["text"][block]
            tokens = np.concatenate(
                [tokenize(texts[chunk])[0] for chunk in slice_by_bytes(texts)]
            )
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["token", "count"]
            )


def _with_outputs(rare: DataFrame, frequent: FrequentTokens) -> DataFrame:
    """Assign output ids to the `rare` tokens by descending count, starting after the ids of the frequent tokens."""
    order = F.desc("count"), F.asc("token")
    local_rank_columns = {
        "position": F.monotonically_increasing_id() % _ROWS_PER_PARTITION,
        "weight": F.lit(1),
    }
    ranked, _ = to_global_prefix_sums(
        rare.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(local_rank_columns),
        "rare",
    )
    return ranked.select(
        "token",
        "count",
        (F.col("position") + _SHARED_OUTPUTS + len(frequent)).alias("output"),
    )


def _encode_training_steps(
    texts: DataFrame,
    frequent: FrequentTokens,
    rare_counts: DataFrame,
    vocab_size: int,
    steps: int,
) -> DataFrame:
    """Encode the texts and write them partitioned by `step`.

    All steps are encoded together, so the texts and rare counts are read only once.
    """
    spark = texts.sparkSession
    path = new_scratch_path(texts.sparkSession, "encoded")
    with temporary_scratch(spark):
        step = F.pmod(F.xxhash64("doc_id"), F.lit(steps)).alias("step")
        encoded = _encode_documents(texts, frequent, rare_counts, vocab_size).select(
            "*", step
        )
        write_partitioned(encoded, path, "step", rebalance=False)
    return read_table(spark, path, encoded.schema)


def _encode_documents(
    documents: DataFrame,
    frequent: FrequentTokens,
    rare_counts: DataFrame,
    vocab_size: int,
) -> DataFrame:
    """Encode each text as count statistics and packed `outputs`. `rare` has the resolved ids of rare and OOV tokens."""
    spark = documents.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(frequent)
    encoded = documents.select(
        "doc_id",
        apply_text_udf(
            lambda texts: broadcast_vocab.value.look_up(texts), _LOOKUP_SCHEMA
        ).alias("found"),
    )
    encoded, metrics = write_with_metrics(
        encoded.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "found.*"
        ),
        new_scratch_path(spark, "outputs"),
        n_listed=F.zeroifnull(F.sum(F.col("n_tokens") - F.col("n_known"))),
    )
    broadcast_vocab.unpersist()
    n_buckets = (metrics["n_listed"] + vocab_size) // _TOKENS_PER_BUCKET + 1
    rare_outputs = _lookup_rare_outputs(
        encoded.where(F.col("n_known") < F.col("n_tokens")), rare_counts, n_buckets
    )
    return (
        encoded.drop("rare")
        .join(rare_outputs, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("n_rare")).alias("n_known"),
            (F.col("log_counts") + F.zeroifnull("log_rare")).alias("log_counts"),
            "outputs",
            F.coalesce("rare", F.lit(b"")).alias("rare"),
        )
    )


def _lookup_rare_outputs(
    listed: DataFrame, rare_counts: DataFrame, n_buckets: int
) -> DataFrame:
    """Look up each row's `rare` tokens, returning their output ids, the number found and the sum of their log counts.

    Each block of texts sends one request row of distinct tokens to each bucket of the table and gets one response row
    of matching entries. This avoids shuffling individual tokens and keeps repeated words from becoming hot keys.
    """
    blocks = listed.select(
        F.expr(f"row div {_TEXTS_PER_BLOCK}").alias("block"), "row", "rare"
    )
    requests = map_batches(
        blocks,
        partial(_build_lookup_requests, n_buckets=n_buckets),
        "bucket long, block long, tokens binary",
    )
    buckets = rare_counts.withColumn(
        "bucket", F.pmod("token", F.lit(n_buckets))
    ).groupBy("bucket")
    responses = (
        requests.groupBy("bucket")
        .cogroup(buckets)
        .applyInArrow(_serve_lookup_requests, "block long, entries binary")
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(
        _apply_lookup_responses, "row long, n_rare long, log_rare double, rare binary"
    )


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = batch["block"].to_numpy()
        for block in np.unique(blocks):
            tokens = pd.unique(
                _unpack_runs(batch["rare"].filter(blocks == block), np.int64)[0]
            )
            buckets = (tokens % n_buckets).astype(np.min_scalar_type(n_buckets))
            bucket_ids, counts = np.unique(buckets, return_counts=True)
            bucket_tokens = _pack_runs(
                tokens[np.argsort(buckets, kind="stable")], counts
            )
            yield pa.record_batch(
                {
                    "bucket": bucket_ids.astype(np.int64),
                    "block": [block] * len(bucket_ids),
                    "tokens": bucket_tokens,
                }
            )


def _serve_lookup_requests(asked: pa.Table, known: pa.Table) -> pa.Table:
    tokens, lengths = _unpack_runs(asked["tokens"].combine_chunks(), np.int64)
    indices = pd.Index(known["token"].to_numpy()).get_indexer(tokens)
    hits = np.flatnonzero(indices >= 0)
    entries = np.rec.fromarrays(
        [known[name].to_numpy() for name in _ENTRY_DTYPE.names], dtype=_ENTRY_DTYPE
    ).take(indices[hits])
    n_hits = np.diff(np.searchsorted(hits, lengths_to_offsets(lengths)))
    return pa.table({"block": asked["block"], "entries": _pack_runs(entries, n_hits)})


def _apply_lookup_responses(listed: pa.Table, answers: pa.Table) -> pa.Table:
    tokens, lengths = _unpack_runs(listed["rare"].combine_chunks(), np.int64)
    entries, _ = _unpack_runs(answers["entries"].combine_chunks(), _ENTRY_DTYPE)
    # A block that spans several batches may receive duplicate entries.
    indices = (
        pc.index_in(tokens, pa.array(entries["token"].copy())).fill_null(-1).to_numpy()
    )
    is_known = indices >= 0
    starts = lengths_to_offsets(lengths)[:-1]
    matched = entries.take(indices[is_known])
    outputs = (tokens & (_SHARED_OUTPUTS - 1)).astype(np.int32)
    log_counts = np.zeros(len(tokens))
    outputs[is_known], log_counts[is_known] = matched["output"], np.log10(
        matched["count"] + 1
    )
    return pa.table(
        {
            "row": listed["row"],
            "n_rare": np.add.reduceat(is_known, starts, dtype=np.int64),
            "log_rare": np.add.reduceat(log_counts, starts),
            "rare": _pack_runs(outputs, lengths),
        }
    )


def _decode_slices(encoded: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flat output ids and the per-text token counts for each slice of encoded texts."""
    for chunk in slice_by_bytes(encoded["outputs"]):
        stored_outputs, lengths = _unpack_runs(encoded["outputs"][chunk], np.int32)
        outputs = stored_outputs.copy()
        outputs[stored_outputs < _SHARED_OUTPUTS] = _unpack_runs(
            encoded["rare"][chunk], np.int32
        )[0]
        yield outputs, lengths


def _init_network(
    frequent: DataFrame, rare: DataFrame, width: int, hash_bits: int | None
) -> Network:
    """Build a network with zero weights, which is a unigram model. Classes are padded with dummy outputs of mass 1."""
    ranked = frequent.toArrow().sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    tokens = ranked["token"].to_numpy()
    counts = ranked["count"].to_numpy() + 1
    histogram = (
        rare.groupBy("count")
        .agg(F.count("*").alias("n"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    rare_counts = histogram["count"].to_numpy() + 1
    n_rare = histogram["n"].to_numpy()
    n_used = _SHARED_OUTPUTS + len(counts) + int(n_rare.sum())
    n_padding = max(width**2 - n_used, (1 - n_used) % (width - 1))

    masses = np.concatenate([[1], counts, rare_counts, [1]])
    repeats = np.concatenate(
        [[_SHARED_OUTPUTS], np.ones_like(counts), n_rare, [n_padding]]
    )
    slots, log_masses = _build_softmax_tree(
        np.repeat(masses.astype(np.min_scalar_type(masses @ repeats)), repeats), width
    )
    if hash_bits is None:
        hash_bits = max((len(log_masses) - 1).bit_length(), _MIN_HASH_BITS)
    return Network(
        frequent=FrequentTokens(pd.Index(tokens), np.append(np.log10(counts), 0)),
        seats=slots,
        log_masses=log_masses,
        weights=np.zeros((len(FEATURES), 2**hash_bits, width), np.float32),
    )


def _build_softmax_tree(
    masses: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a `width`-ary Huffman tree and return it as a network's `seats` and `log_masses`.

    Grouping the lowest-mass nodes first minimizes the number of softmaxes per corpus token. Nodes whose mass does not
    exceed that of the next class are grouped in the same pass. The dtype of `masses` must be able to hold their sum.
    """
    n_outputs, n_assigned = len(masses), 0
    n_slots = (n_outputs - 1) // (width - 1) * width
    slots = np.empty(n_slots, np.min_scalar_type(n_slots))
    log_masses = np.empty(n_slots, np.float32)
    pending = np.arange(n_outputs, dtype=slots.dtype)
    while len(pending) > 1:
        pending = pending[np.argsort(masses, kind="stable")]
        masses = np.sort(masses)
        n = (
            int(
                np.searchsorted(masses, masses[:width].sum(dtype=masses.dtype), "right")
            )
            // width
            * width
        )
        slots[pending[:n]] = np.arange(n_assigned, n_assigned + n, dtype=slots.dtype)
        np.log(masses[:n], out=log_masses[n_assigned : n_assigned + n], dtype=float)
        classes = np.arange(n // width, dtype=slots.dtype) + (
            n_outputs + n_assigned // width
        )
        pending = np.append(pending[n:], classes)
        masses = np.append(
            masses[n:], masses[:n].reshape(-1, width).sum(1, masses.dtype)
        )
        n_assigned += n
    return slots, log_masses.reshape(-1, width)


def _train_step(
    encoded: DataFrame,
    n_tokens: int,
    network: Network,
    curvature: DataFrame,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Update the weights in place from the observed and expected feature counts, and return the new curvature.

    The observed counts, expected counts and `curvature` are each as large as the weights. To limit memory, each task
    aggregates only one kind of count, the curvature stays in a table of stripes, and only the deltas are streamed to
    the driver. Every shuffle also costs that much disk, so all three are combined in a single shuffle.
    """
    broadcast_network = encoded.sparkSession.sparkContext.broadcast(network)
    shape = network.weights.shape

    def compute_partial_counts(
        add_counts: Callable[[Network, pa.RecordBatch, np.ndarray], None], kind: str
    ) -> DataFrame:
        def accumulate(batch: pa.RecordBatch, task_totals: np.ndarray) -> None:
            add_counts(broadcast_network.value, batch, task_totals)

        tokens_per_task = min(
            int(network.weights.size * _TOKENS_PER_WEIGHT[kind]), _MAX_TOKENS_PER_TASK
        )
        texts = encoded.coalesce(n_tokens // tokens_per_task + 1)
        sums = summed_stripes(
            texts,
            ["outputs", "rare"],
            accumulate,
            shape,
            np.float32,
            shape[2],
            in_parts=True,
        )
        return sums.withColumn("kind", F.lit(kind))

    counts = compute_partial_counts(Network.add_expected, "expected").union(
        compute_partial_counts(Network.add_observed, "observed")
    )
    stripes = counts.union(curvature.withColumn("kind", F.lit("curvature")))
    # Without an explicit repartition, Spark would process all stripes in one task when each input has one partition.
    updates = (
        stripes.repartition("start")
        .groupBy("start")
        .applyInArrow(_update_stripe, _UPDATE_SCHEMA)
    )
    with temporary_settings(encoded.sparkSession, _SMALL_BATCH_CONF):
        updates = checkpoint(updates)
    broadcast_network.destroy()
    for start, stripe in updates.select("start", "change").toLocalIterator():
        delta = np.frombuffer(stripe, np.float32)
        network.weights.ravel()[start : start + len(delta)] += delta
    return updates.select("start", "curvature")


def _update_stripe(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a damped diagonal Newton step for one stripe of weights.

    Adding the mean of the observed and expected counts to the curvature bounds the step, however much they differ.
    A stripe has no counts if this step's texts don't touch it, and no curvature if no earlier step did.
    """
    sums = {}
    for batch in batches:
        for kind, partial_sum in zip(batch["kind"].to_pylist(), batch["stripe"]):
            sums[kind] = sums.get(kind, 0) + np.frombuffer(
                partial_sum.as_buffer(), np.float32
            )
    observed, expected, prev_curvature = (
        sums.get(kind, np.float32(default))
        for kind, default in (
            ("observed", 0),
            ("expected", 0),
            ("curvature", _PRIOR_COUNT),
        )
    )
    curvature = prev_curvature + (observed + expected) / 2
    delta = _DAMPING * (observed - expected) / curvature
    yield pa.record_batch(
        {
            "start": [key[0].as_py()],
            "curvature": [curvature.tobytes()],
            "change": [delta.tobytes()],
        }
    )
