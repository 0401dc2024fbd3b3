"""Feature hashing for word n-grams, both within lines and across line breaks."""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallypoint.arguments import require_integer
from tallypoint.llm.words import (
    RaggedArray,
    TokenizedTexts,
    normalize_alphanumeric,
    sizes_to_offsets,
)

_NGRAMS_PER_BATCH = 2**18


@dataclass(frozen=True)
class HashedNgrams:
    """Hash space-joined n-grams of 1 to ``max_words`` words with CRC-32, modulo ``buckets``.

    A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
    """

    max_words: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        require_integer("max_words", self.max_words, 1)
        require_integer("buckets", self.buckets, 1)

    @property
    def bucket_type(self) -> np.dtype:
        return np.min_scalar_type(self.buckets - 1)

    def within(self, lines: pa.Array) -> tuple[np.ndarray, RaggedArray]:
        """Return the word count and n-gram buckets of each line."""
        words = TokenizedTexts.of(normalize_alphanumeric(lines))
        return words.codes.sizes, self._ngrams(words, lambda first, last: first <= last)

    def across(self, texts: pa.Array) -> RaggedArray:
        """Return the buckets of the n-grams that span a line break in each text."""
        lines = pc.split_pattern(texts, "\n")
        line_words = TokenizedTexts.of(normalize_alphanumeric(lines.flatten()))
        offsets = line_words.codes.offsets[
            sizes_to_offsets(lines.value_lengths().to_numpy())
        ]
        text_words = TokenizedTexts(
            RaggedArray(line_words.codes.values, offsets), line_words.vocabulary
        )
        line_ids = line_words.codes.owners
        return self._ngrams(
            text_words, lambda first, last: line_ids[first] < line_ids[last]
        )

    def unpacked(self, packed: pa.Array) -> RaggedArray:
        """Deserialize buckets written by ``RaggedArray.to_binary``."""
        values = np.frombuffer(b"".join(packed.to_pylist()), self.bucket_type)
        return RaggedArray(
            values,
            sizes_to_offsets(pc.binary_length(packed).to_numpy() // values.itemsize),
        )

    def _ngrams(
        self,
        words: TokenizedTexts,
        predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> RaggedArray:
        """Hash the n-grams whose first and last word positions satisfy ``predicate``."""
        word_rows = words.codes.owners
        buckets = [np.empty(0, self.bucket_type)]
        ngram_rows = []
        for last_offset in range(self.max_words):
            starts = np.arange(len(word_rows) - last_offset)
            starts = starts[
                (word_rows[starts] == word_rows[last_offset:])
                & predicate(starts, starts + last_offset)
            ]
            ngram_rows.append(word_rows[starts])
            if last_offset:
                batches = np.array_split(starts, 1 + len(starts) // _NGRAMS_PER_BATCH)
                buckets += [
                    self._hashed(_build_ngrams(words, batch, last_offset + 1))
                    for batch in batches
                ]
            elif len(starts):
                buckets.append(
                    self._hashed(words.vocabulary)[words.codes.values[starts]]
                )
        ngram_rows = np.concatenate(ngram_rows)
        sizes = np.bincount(ngram_rows, minlength=len(words.codes.sizes))
        return RaggedArray(
            np.concatenate(buckets)[ngram_rows.argsort(kind="stable")],
            sizes_to_offsets(sizes),
        )

    def _hashed(self, ngrams: pa.Array) -> np.ndarray:
        checksums = map(
            zlib.crc32, ngrams.view(pa.binary()).to_numpy(zero_copy_only=False)
        )
        return (np.fromiter(checksums, np.int64) % self.buckets).astype(
            self.bucket_type
        )


def _build_ngrams(words: TokenizedTexts, starts: np.ndarray, n_words: int) -> pa.Array:
    parts = (
        words.vocabulary.take(words.codes.values[starts + offset])
        for offset in range(n_words)
    )
    return pc.binary_join_element_wise(*parts, " ")
