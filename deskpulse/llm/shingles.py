"""Find word shingles that occur in more than one document, using vertical partitioning.

The shingle hash space is range-partitioned into fragments. Each fragment receives its hash range from every document,
so it can identify shared shingles and regroup them by document. Most shingles occur in only one document and are
dropped there. Shingles are shuffled as packed arrays, at about nine bytes per shingle, which is why this does not use
a plain explode and groupBy.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from deskpulse.llm.tasks import lengths_to_offsets, lists, map_batches, slice_by_bytes
from deskpulse.llm.words import (
    NON_WHITESPACE_TABLE,
    GOLDEN_RATIO_64,
    Words,
    mix64,
    get_utf8_buffers,
)

_BLOCK_BYTES = 4 * 2**20

# A posting is (doc_id, value, kind). The value is an unchecked shingle, a shared shingle, or the shingle set's size.
_UNDECIDED, _SHARED, _SIZE = range(3)
_POSTING_TYPES = {"doc_ids": np.int64, "values": np.uint64, "kinds": np.uint8}
_PACKED_SCHEMA = "part int, doc_ids binary, values binary, kinds binary"


def find_shared_shingles(
    documents: DataFrame, shingle_size: int, min_shared_pct: int, n_fragments: int
) -> DataFrame:
    """Return doc_id, n_shingles and the sorted shared shingles (empty if less than `min_shared_pct` are shared).

    `documents` must have a unique doc_id of type long and a text column, with no nulls.
    """

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slice_by_bytes(batch["text"], _BLOCK_BYTES):
                doc_ids = batch["doc_id"][block].to_numpy()
                shingles, sizes = build_shingle_sets(batch["text"][block], shingle_size)
                # A shingle repeated within the block is already known to be shared. Send one posting to its fragment
                # and partition the rest by document, to avoid skew from passages that occur in most documents.
                codes = pd.factorize(shingles)[0]
                is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
                doc_partitions = _hash_to_range(mix64(doc_ids), n_fragments)
                yield _pack(
                    np.append(
                        np.where(
                            is_first,
                            _hash_to_range(shingles, n_fragments),
                            np.repeat(doc_partitions, sizes),
                        ),
                        doc_partitions,
                    ),
                    np.append(np.repeat(doc_ids, sizes), doc_ids),
                    np.append(shingles, sizes.astype(np.uint64)),
                    np.append(
                        np.where(np.bincount(codes)[codes] > 1, _SHARED, _UNDECIDED),
                        np.full(len(sizes), _SIZE),
                    ),
                )

    def drop_unshared(fragment: pa.Table) -> pa.Table:
        doc_ids, values, kinds = _unpack(fragment)
        sorted_values = np.sort(values)
        duplicates = pd.Index(
            pd.unique(sorted_values[1:][sorted_values[1:] == sorted_values[:-1]])
        )
        keep_idx = np.flatnonzero(
            (kinds != _UNDECIDED) | (duplicates.get_indexer(values) >= 0)
        )
        doc_partitions = _hash_to_range(mix64(doc_ids[keep_idx]), n_fragments)
        return pa.Table.from_batches(
            [
                _pack(
                    doc_partitions, doc_ids[keep_idx], values[keep_idx], kinds[keep_idx]
                )
            ]
        )

    def group_by_document(partition: pa.Table) -> pa.Table:
        doc_ids, values, kinds = _unpack(partition)
        is_size = kinds == _SIZE
        unique_doc_ids = doc_ids[is_size]
        sizes = values[is_size].view(np.int64)
        doc_idx = pd.Index(unique_doc_ids).get_indexer(doc_ids[~is_size])
        shingles = values[~is_size].view(np.int64)
        meets_threshold = (
            100 * np.bincount(doc_idx, minlength=len(sizes)) >= min_shared_pct * sizes
        )[doc_idx]
        doc_idx = doc_idx[meets_threshold]
        shingles = shingles[meets_threshold]
        sorted_shingles = lists(
            shingles[np.lexsort((shingles, doc_idx))], doc_idx, len(sizes)
        )
        return pa.table(
            {"doc_id": unique_doc_ids, "n_shingles": sizes, "shingles": sorted_shingles}
        )

    # Map each `part` directly to its own partition. Hash partitioning would give some tasks several and others none.
    by_fragment = (
        map_batches(documents, emit_postings, _PACKED_SCHEMA)
        .repartitionById(n_fragments, "part")
        .groupBy("part")
    )
    by_doc_partition = (
        by_fragment.applyInArrow(drop_unshared, _PACKED_SCHEMA)
        .repartitionById(n_fragments, "part")
        .groupBy("part")
    )
    return by_doc_partition.applyInArrow(
        group_by_document, "doc_id long, n_shingles long, shingles array<long>"
    )


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated per-text shingle sets and their sizes. A text under `shingle_size` words is one shingle."""
    words = Words.of(texts, NON_WHITESPACE_TABLE)
    hashes = words.hashes()
    n_remaining = words.bounds[words.owners + 1] - np.arange(len(words))
    shingles = hashes.copy()
    for offset in range(1, shingle_size):
        shingles *= GOLDEN_RATIO_64
        shingles[:-offset] += hashes[offset:] * (n_remaining[:-offset] > offset)
    is_valid = (n_remaining >= shingle_size) | ~words.follows()
    shingles = mix64(shingles[is_valid])
    text_idx = words.owners[is_valid]
    for start, end in pairwise(lengths_to_offsets(np.bincount(text_idx)).tolist()):
        shingles[start:end].sort()
    is_distinct = (np.diff(text_idx, prepend=-1) != 0) | (
        shingles != np.roll(shingles, 1)
    )
    return shingles[is_distinct], np.bincount(
        text_idx[is_distinct], minlength=len(texts)
    )


def _hash_to_range(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    return ((hashes >> 32) * n_ranges >> 32).astype(np.min_scalar_type(n_ranges))


def _pack(partition_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack postings into one row per non-empty partition, with each column serialised as a raw array."""
    order = np.argsort(partition_ids, kind="stable")
    partition_ids = partition_ids[order].astype(np.int32)
    starts = np.flatnonzero(np.diff(partition_ids, prepend=-1))
    packed = {"part": partition_ids[starts]}
    for (name, dtype), column in zip(_POSTING_TYPES.items(), columns, strict=True):
        values = column.astype(dtype, copy=False)[order]
        offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
        packed[name] = pa.Array.from_buffers(
            pa.binary(), len(starts), [None, *map(pa.py_buffer, (offsets, values))]
        )
    return pa.record_batch(packed)


def _unpack(packed: pa.Table) -> list[np.ndarray]:
    return [
        np.concatenate(
            [
                np.frombuffer(get_utf8_buffers(chunk)[0], dtype)
                for chunk in packed[name].chunks
            ]
        )
        for name, dtype in _POSTING_TYPES.items()
    ]
