"""Subword encoders that load public tokenizer files and tokenize each distinct word once.

An encoder embeds its file's content, so executors do not need the file. Broadcast the encoder so
that each Python worker reuses one instance, and its word cache, across tasks.
"""

from __future__ import annotations

import base64
import os
from abc import ABC, abstractmethod
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tallypoint.llm.words import (
    RaggedArrayBuilder,
    RaggedArray,
    WordIndex,
    TokenizedTexts,
    sizes_to_offsets,
)

_WORDS_PER_CALL = 200

# Mixes whitespace and scripts to detect tokenizers whose ids depend on a word's context.
_PROBE_TEXT = "It's  a\ttest,\n\n 12 Äpfel - (naïve)  \r\n中文 end. "

# Pre-tokenization regex that byte-level BPE rank files expect.
_RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class WordEncoder(ABC):
    """Encodes texts word by word, caching token ids until the cache is full."""

    # A worker stops caching new words once the cached words and ids reach this size.
    memory_bytes = 32 * 2**20

    def __init__(self) -> None:
        self._known = WordIndex(pa.array([], pa.string()))
        self._known_ids = RaggedArrayBuilder(np.uint32)

    @abstractmethod
    def _tokenize(self, words: list[str]) -> RaggedArray:
        """Return the token ids of each word."""

    def remember(self, words: pa.Array) -> None:
        """Warm the cache with distinct, uncached words to avoid tokenizing them in every worker."""
        self._remember(words, self._ids_of(words))

    def positions(self, words: TokenizedTexts) -> np.ndarray:
        """Return the cache index of each vocabulary entry, or -1 for a cache miss."""
        return self._known.positions(words.vocabulary)

    def encode_words(
        self, words: TokenizedTexts, positions: np.ndarray | None = None
    ) -> RaggedArray:
        """Return the token ids of each text. Pass precomputed ``positions`` to skip the lookup."""
        positions = self.positions(words) if positions is None else positions
        is_new = positions < 0
        new_words = words.vocabulary.filter(is_new)
        cached_ids = self._known_ids.runs
        new_ids = self._ids_of(new_words)
        ids = cached_ids.take(positions[~is_new]).followed_by(new_ids)
        if (
            sum(array.nbytes for array in (self._known.words, *cached_ids))
            < self.memory_bytes
        ):
            self._remember(new_words, new_ids)
        row_indices = np.empty_like(positions)
        row_indices[np.argsort(is_new, kind="stable")] = np.arange(len(row_indices))
        ids_by_word = ids.take(row_indices.take(words.codes.values))
        return RaggedArray(ids_by_word.values, ids_by_word.offsets[words.codes.offsets])

    def _ids_of(self, words: pa.Array) -> RaggedArray:
        batches = [
            self._tokenize(words.slice(start, _WORDS_PER_CALL).to_numpy(False).tolist())
            for start in range(0, len(words), _WORDS_PER_CALL)
        ]
        return _lists_to_ragged_array([]).followed_by(*batches)

    def _remember(self, words: pa.Array, ids: RaggedArray) -> None:
        self._known.extend(words)
        self._known_ids.extend(ids)


class JsonEncoder(WordEncoder):
    """Encoder for the JSON format of the ``tokenizers`` package. Adds no special tokens."""

    # Normalization makes a cache miss five times as expensive as with a rank file.
    memory_bytes = 64 * 2**20

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._ids("\0")
        ids_by_word = [self._ids(word) for word in _PROBE_TEXT.split()]
        self._ignores_spacing = self._ids(_PROBE_TEXT) == list(chain(*ids_by_word))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Whitespace-sensitive tokenizers encode whole texts."""
        if self._ignores_spacing:
            return self.encode_words(TokenizedTexts.of(texts))
        return _lists_to_ragged_array(
            [self._ids(text or "") for text in texts.to_pylist()]
        )

    def _ids(self, text: str) -> list[int]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _tokenize(self, words: list[str]) -> RaggedArray:
        # One call for all words is twice as fast, and correct unless a word yields the separator id.
        if len(self._separator) == 1:
            joined_ids = np.array(self._ids(" \0 ".join([*words, ""])), np.uint32)
            ids = _split_on_separator(joined_ids, self._separator[0])
            if len(ids.sizes) == len(words):
                return ids
        return _lists_to_ragged_array([self._ids(word) for word in words])


class RankEncoder(WordEncoder):
    """Encoder for a byte-level BPE rank file. Each word is encoded with one leading space."""

    def __init__(self, path: str):
        super().__init__()
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.size = max(ranks.values()) + 1
        self._line_end = ranks[b"\n"]
        self._encoding = tiktoken.Encoding(
            "words",
            pat_str=_RANK_FILE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def _tokenize(self, words: list[str]) -> RaggedArray:
        joined_ids = self._encoding.encode_to_numpy(" " + "\n ".join(words) + "\n")
        ids = _split_on_separator(joined_ids, self._line_end)
        if len(ids.sizes) == len(words):
            return ids
        return _lists_to_ragged_array(
            [self._encoding.encode_ordinary(f" {word}") for word in words]
        )


def append_end_token(ids: RaggedArray, end_id: int) -> RaggedArray:
    """Append ``end_id`` to each token sequence."""
    return RaggedArray(
        np.insert(ids.values, ids.offsets[1:], end_id), sizes_to_offsets(ids.sizes + 1)
    )


def _lists_to_ragged_array(id_lists: list[list[int]]) -> RaggedArray:
    return RaggedArray(
        np.fromiter(chain(*id_lists), np.uint32),
        sizes_to_offsets([len(ids) for ids in id_lists]),
    )


def _split_on_separator(ids: np.ndarray, separator: int) -> RaggedArray:
    ends = np.flatnonzero(ids == separator)
    return RaggedArray(
        ids[ids != separator], np.concatenate([[0], ends - np.arange(len(ends))])
    )
