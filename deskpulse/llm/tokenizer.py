"""Batch encoding of texts to token ids, using a Hugging Face `tokenizers` file."""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from deskpulse.llm.tasks import lengths_to_offsets, slice_by_bytes
from deskpulse.llm.words import get_utf8_buffers

# Larger blocks have a lower proportion of distinct words, so deduplication saves more work.
_BLOCK_BYTES = 16 * 2**20

_DEFAULT_FILE = "byte_bpe_50k.json"
_WORDS_PER_CALL = 512


@dataclass(frozen=True)
class Encoder:
    """Wraps the tokenizer JSON so executors don't need the file. Special token strings are encoded as plain text."""

    definition: str

    @classmethod
    def load(cls, path: str | None = None) -> "Encoder":
        """Load a tokenizer file, defaulting to the byte-level BPE in $TOKENIZER_DIR."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)).read_text(
                encoding="utf-8"
            )
        )

    def n_ids(self) -> int:
        return max(Tokenizer.from_str(self.definition).get_vocab().values()) + 1

    def encode(
        self, texts: pa.Array, eos_id: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield flattened token ids and per-text counts for each slice of `texts`, appending `eos_id` to every text."""
        encode_block = (
            self._encode_distinct_words
            if self._splits_at_spaces
            else self._encode_whole
        )
        for block in slice_by_bytes(texts, _BLOCK_BYTES):
            for ids, offsets in encode_block(texts[block]):
                yield np.insert(ids, offsets[1:], eos_id), np.diff(offsets).astype(
                    np.int64
                ) + 1
            pa.default_memory_pool().release_unused()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark runs one task per core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _splits_at_spaces(self) -> bool:
        """Whether this is a plain byte-level tokenizer whose tokens never span a word and the following space."""
        config = json.loads(self.definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
            and all(token["special"] for token in config.get("added_tokens", []))
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), [len(token) for token in vocabulary]
        ).astype(np.int64)

    def _encode_whole(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in slice_by_bytes(texts):
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            yield np.fromiter(
                chain.from_iterable(id_lists), np.int32
            ), lengths_to_offsets([len(ids) for ids in id_lists])

    def _encode_distinct_words(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode each distinct word once. Produces the same ids as `_encode_whole`, several times faster."""
        words, n_words = zip(
            *(_pre_tokenize(texts[chunk]) for chunk in slice_by_bytes(texts))
        )
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        ids_by_word = self._encode_each(words.dictionary)
        for start, counts in zip(
            lengths_to_offsets([chunk_counts.sum() for chunk_counts in n_words]),
            n_words,
        ):
            token_ids = ids_by_word.take(words.indices[start : start + counts.sum()])
            yield token_ids.flatten().to_numpy(), token_ids.offsets.to_numpy()[
                lengths_to_offsets(counts)
            ]

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Tokens cover the input without gaps, so byte offsets give the word boundaries."""
        id_batches = [np.empty(0, np.int32)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            [encoding] = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            id_batches.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_batches)
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
            ids,
        )

    def __reduce__(self) -> tuple:
        """Pickle only the definition, since a pickled tokenizer loses its `encode_special_tokens` setting."""
        return Encoder, (self.definition,)


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split `texts` into words, keeping leading whitespace, and return the words and per-text word counts.

    Splits occur at each space or line feed that follows a known non-whitespace character: printable ASCII, or a
    two-byte character at or above U+00C0.
    """
    raw, offsets = get_utf8_buffers(texts)
    data = np.frombuffer(raw, np.uint8)
    is_non_whitespace = (data > 0x20) & (data < 0x7F)
    is_non_whitespace[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_whitespace[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(raw)
    )
    return words, np.diff(np.searchsorted(word_offsets, offsets))
