"""Detect and remove benchmark contamination in training documents.

Each task processes its documents one shard at a time and builds an FM-index of the shard's words. All benchmark
phrases are searched in one batch, their occurrences are located, and overlapping or adjacent matches are merged into
spans. Documents are never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An item's phrases are its
n-grams of `window` words; a shorter item is a single phrase, and an item without words has none.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.corpus import PassthroughColumns, text_or_empty
from deskpulse.llm.fm_index import FmIndex
from deskpulse.llm.tasks import (
    lengths_to_offsets,
    lists,
    apply_text_udf,
    concat_ranges,
    records,
    spread,
)
from deskpulse.llm.words import ALPHANUMERIC_TABLE, Words
from deskpulse.sources.workspace import materialize

_SPANS_TYPE = "array<struct<first_word long, end_word long, start long, end long>>"
_BETWEEN_TEXTS, _FIRST_WORD = 1, 2


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. Each index covers `shard_bytes` of text; the benchmark takes one pass per `block_bytes` block."""

    window: int = 10
    shard_bytes: int = 2 * 2**20
    block_bytes: int = 2 * 2**20


@dataclass(frozen=True)
class Phrases:
    """The distinct phrases of a benchmark.

    Phrase `i` consists of `vocabulary[words[i, :lengths[i]]]` and occurs in `items[bounds[i]:bounds[i + 1]]`.
    """

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, benchmark: pa.Table, window: int) -> "Phrases":
        words = Words.of(benchmark["text"].combine_chunks(), ALPHANUMERIC_TABLE)
        codes, vocabulary = pd.factorize(words.hashes())
        n_phrases = np.maximum(words.counts - window + 1, words.counts > 0)
        starts = concat_ranges(words.bounds[:-1], n_phrases)
        items = words.owners[starts]
        windows = sliding_window_view(
            np.pad(codes.astype(np.int32), (0, window)), window
        )[starts]
        windows[np.arange(window) >= words.counts[items, None]] = -1
        phrases, phrase_indices, counts = np.unique(
            windows, axis=0, return_inverse=True, return_counts=True
        )
        return cls(
            vocabulary=vocabulary,
            words=phrases,
            lengths=(phrases >= 0).sum(axis=1),
            bounds=lengths_to_offsets(counts),
            items=items[np.argsort(phrase_indices)],
            item_ids=benchmark["item_id"].combine_chunks(),
        )

    def find_in(self, shard: pa.Array, across_cuts: bool = False) -> pa.StructArray:
        """Find the matches in each text. With `across_cuts`, spans also cover phrases formed by removing matches."""
        words = Words.of(shard, ALPHANUMERIC_TABLE)
        hashes = words.hashes()
        is_matched, text_indices, phrase_indices = self._occurrences(
            hashes, words.bounds
        )
        texts_to_rescan = text_indices
        while across_cuts and len(texts_to_rescan):
            remaining = np.flatnonzero(
                np.isin(words.owners, texts_to_rescan) & ~is_matched
            )
            offsets = lengths_to_offsets(
                np.bincount(words.owners[remaining], minlength=len(shard))
            )
            is_matched[remaining], texts_to_rescan, _ = self._occurrences(
                hashes[remaining], offsets
            )

        first, last = words.runs(is_matched)
        text_offset, (start, end) = words.bounds[words.owners[first]], words.characters(
            first, last
        )
        spans = records(
            first_word=first - text_offset,
            end_word=last + 1 - text_offset,
            start=start,
            end=end,
        )
        return records(
            n_words=words.counts,
            item_ids=self._item_ids(text_indices, phrase_indices, len(shard)),
            spans=lists(spans, words.owners[first], len(shard)),
        )

    def _occurrences(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of matched words and the text and phrase index of each match. `offsets` delimits the texts."""
        codes, alphabet = pd.factorize(hashes)
        index = FmIndex(np.insert(codes + _FIRST_WORD, offsets[1:], _BETWEEN_TEXTS))
        vocab_codes = pd.Index(alphabet).get_indexer(self.vocabulary)
        rows, counts = index.search(
            np.where(vocab_codes < 0, 0, vocab_codes + _FIRST_WORD)[self.words],
            self.lengths,
        )
        positions = index.locate(concat_ranges(rows, counts))
        phrase_indices = np.repeat(np.arange(len(rows)), counts)

        text_indices = (
            np.searchsorted(offsets + np.arange(len(offsets)), positions, "right") - 1
        )
        match_ends = np.zeros(len(hashes), np.int64)
        np.maximum.at(
            match_ends,
            positions - text_indices,
            positions - text_indices + self.lengths[phrase_indices],
        )
        return (
            np.maximum.accumulate(match_ends) > np.arange(len(hashes)),
            text_indices,
            phrase_indices,
        )

    def _item_ids(
        self, text_indices: np.ndarray, phrase_indices: np.ndarray, n_texts: int
    ) -> pa.ListArray:
        text_indices, phrase_indices = np.divmod(
            np.unique(text_indices << 32 | phrase_indices), 2**32
        )
        counts = self.bounds[phrase_indices + 1] - self.bounds[phrase_indices]
        items = self.items[concat_ranges(self.bounds[phrase_indices], counts)]
        text_indices, items = np.divmod(
            np.unique(np.repeat(text_indices, counts) << 32 | items), 2**32
        )
        return lists(self.item_ids.take(items), text_indices, n_texts)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` (matched word count), `item_ids` (distinct, sorted) and `spans` per row.

    Spans hold zero-based, end-exclusive word and character offsets. Texts are never truncated, and a null text has no
    words. An item with a null id produces matches but isn't listed; benchmark rows sharing an id count as one item.
    Null and duplicate doc_ids are passed through and other columns are ignored. Empty `documents` yields no rows,
    and an empty benchmark yields no matches.
    """
    df = _with_matches(
        documents.select("doc_id", text_or_empty()),
        _get_distinct_items(benchmark),
        config,
    )
    n_hit = F.aggregate(
        "found.spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("found.item_ids")))
    return df.select(
        "doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        item_ids.alias("item_ids"),
        "found.spans",
    )


def remove_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Remove the spans reported by `find_contamination` from `text`, dropping rows that lose all their words.

    Removing a span makes the words on either side adjacent. Any phrase they form is also removed, until none remain.
    Rows without a match, including null and empty texts, are unchanged. So are all other columns except
    `length_column`: if present, it is set to the new character count of each modified text.
    """
    has_length = length_column in documents.columns
    passthrough = PassthroughColumns(
        documents,
        text=F.col("text").cast("string"),
        length=documents[length_column] if has_length else F.lit(0),
    )
    items = _get_distinct_items(benchmark)
    if _fits_in_one_block(items, config.block_bytes):
        clean_df = _remove_spans(passthrough.rows, items, config, across_cuts=True)
    else:
        clean_df = _remove_spans_iteratively(passthrough.rows, items, config)
    length_update = {length_column.lower(): F.col("length")} if has_length else {}
    return passthrough.restore(clean_df, text=F.col("text"), **length_update)


def _remove_spans_iteratively(
    df: DataFrame, items: DataFrame, config: SearchConfig
) -> DataFrame:
    """Remove matched spans repeatedly until none remain.

    No task holds all blocks of a large benchmark, so modified texts must be rescanned against every block.
    """
    clean_dfs = []
    while True:
        result_df = materialize(_remove_spans(df, items, config), "cut-texts")
        clean_dfs.append(result_df.where("NOT was_cut"))
        if (df := result_df.where("was_cut")).isEmpty():
            return reduce(lambda acc, clean_df: acc.union(clean_df), clean_dfs)


def _remove_spans(
    df: DataFrame, items: DataFrame, config: SearchConfig, across_cuts: bool = False
) -> DataFrame:
    """Remove matched spans from `text`, update `length` and set the `was_cut` flag. Drop fully matched rows."""
    text, spans = F.col("text"), F.col("found.spans")
    clean_segments = F.zip_with(
        F.array_prepend(spans["end"], F.lit(0).cast("long")),
        F.array_append(spans["start"], F.length(text).cast("long")),
        lambda start, end: F.substring(
            text, (start + 1).cast("int"), (end - start).cast("int")
        ),
    )
    is_fully_matched = F.exists(
        spans, lambda span: span.end_word - span.first_word == F.col("found.n_words")
    )
    updated_columns = {
        "text": F.coalesce("cut", text),
        "length": F.coalesce(F.length("cut"), "length"),
    }
    return (
        _with_matches(df, items, config, across_cuts)
        .where(~is_fully_matched)
        .withColumn("was_cut", F.size(spans) > 0)
        .withColumn("cut", F.when(F.col("was_cut"), F.array_join(clean_segments, "")))
        .withColumns(updated_columns)
        .drop("found", "cut")
    )


def _get_distinct_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select("item_id", text_or_empty()).distinct()


def _with_matches(
    df: DataFrame, items: DataFrame, config: SearchConfig, across_cuts: bool = False
) -> DataFrame:
    result_type = (
        f"n_words long, item_ids array<{items.dtypes[0][1]}>, spans {_SPANS_TYPE}"
    )

    def find_matches(block: pa.Table) -> Column:
        broadcast = items.sparkSession.sparkContext.broadcast(
            Phrases.of(block, config.window)
        )
        return apply_text_udf(
            lambda shard: broadcast.value.find_in(shard, across_cuts),
            result_type,
            config.shard_bytes,
        )

    blocks = _split_into_blocks(items, config.block_bytes)
    df = spread(df).withColumn("found", find_matches(next(blocks)))
    for block in blocks:
        # Materialize the matches so far so that the previous block's broadcast can be released.
        df = materialize(df, "contamination").withColumn("more", find_matches(block))
        merged_matches = F.struct(
            "found.n_words",
            F.concat("found.item_ids", "more.item_ids").alias("item_ids"),
            _merge_spans(F.concat("found.spans", "more.spans")).alias("spans"),
        )
        df = df.withColumn("found", merged_matches).drop("more")
    return df


def _fits_in_one_block(items: DataFrame, block_bytes: int) -> bool:
    n_items, total_bytes = items.select(
        F.count("*"), F.sum(F.octet_length("text") + 8)
    ).first()
    return n_items <= 1 or total_bytes <= block_bytes


def _split_into_blocks(
    items: DataFrame, block_bytes: int, depth: int = 0
) -> Iterator[pa.Table]:
    """Recursively bisect the items by hash until each block fits in `block_bytes` or holds a single item."""
    if _fits_in_one_block(items, block_bytes):
        yield items.toArrow()
    else:
        in_lower_half = F.xxhash64(F.lit(depth), "item_id", "text") < 0
        yield from _split_into_blocks(
            items.where(in_lower_half), block_bytes, depth + 1
        )
        yield from _split_into_blocks(
            items.where(~in_lower_half), block_bytes, depth + 1
        )


def _merge_spans(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end_word", F.greatest(last.end_word, span.end_word))
        extended = extended.withField("end", F.greatest(last.end, span.end))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(span.first_word <= last.end_word, merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(F.sort_array(spans), F.array().cast(_SPANS_TYPE), merge_span)
