"""Tokenization and word shingling for batches of texts, backed by flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Characters stripped from both ends of a word before lookup or comparison.
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’‚“”„–—…"

# Translation table that maps non-alphanumeric ASCII characters to spaces and lowercases A-Z.
_ALPHANUMERIC_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive row sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    positions = np.repeat(starts - offsets[:-1], sizes)
    positions += np.arange(offsets[-1])
    return positions


class RaggedArray(NamedTuple):
    """Variable-length rows, one per text: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def run(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> RaggedArray:
        starts = self.offsets.take(indices)
        sizes = self.offsets.take(indices + 1) - starts
        return RaggedArray(
            self.values.take(concat_ranges(starts, sizes)), sizes_to_offsets(sizes)
        )

    def followed_by(self, *others: RaggedArray) -> RaggedArray:
        parts = (self, *others)
        starts = sizes_to_offsets([len(part.values) for part in parts])
        shifted_offsets = (
            part.offsets[1:] + start for part, start in zip(others, starts[1:])
        )
        values = np.concatenate([part.values for part in parts])
        return RaggedArray(values, np.concatenate([self.offsets, *shifted_offsets]))

    def sums(self, terms: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Return the per-row sums of ``terms``, which has one entry per value."""
        is_nonempty = self.sizes > 0
        totals = np.zeros(len(is_nonempty), dtype)
        totals[is_nonempty] = np.add.reduceat(
            terms, self.offsets[:-1][is_nonempty], dtype=dtype
        )
        return totals

    def distinct(self) -> RaggedArray:
        """Return a copy with each row sorted and deduplicated."""
        values = self.values.copy()
        for start, end in zip(self.offsets.tolist(), self.offsets[1:].tolist()):
            values[start:end].sort()
        is_new = np.ones(len(values), bool)
        is_new[1:] = values[1:] != values[:-1]
        is_new[self.offsets[:-1][self.sizes > 0]] = True
        return RaggedArray(values[is_new], sizes_to_offsets(self.sums(is_new)))

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class RaggedArrayBuilder:
    """Builds a ``RaggedArray`` in place. Spare capacity uses no memory until it is written to."""

    def __init__(self, value_type: type, offset_type: type = np.int64):
        self._values = np.empty(0, value_type)
        self._offsets = np.zeros(1, offset_type)
        self._count = 0

    @property
    def runs(self) -> RaggedArray:
        return RaggedArray(
            self._values[: self._offsets[self._count]], self._offsets[: self._count + 1]
        )

    def extend(self, rows: RaggedArray) -> None:
        end = int(self._offsets[self._count])
        self._values = _write_to_buffer(self._values, end, rows.values)
        self._offsets = _write_to_buffer(
            self._offsets, self._count + 1, end + rows.offsets[1:]
        )
        self._count += len(rows.sizes)


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    end = start + len(values)
    if end > len(buffer):
        existing = buffer[:start]
        buffer = np.empty(max(end, 2 * len(buffer)), buffer.dtype)
        buffer[:start] = existing
    buffer[start:end] = values
    return buffer


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: ``codes`` index a ``vocabulary``, so work is done per distinct word."""

    codes: RaggedArray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace. A null text has no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        codes = RaggedArray(
            encoded.indices.to_numpy(),
            sizes_to_offsets(tokens.value_lengths().to_numpy()),
        )
        return cls(codes, encoded.dictionary)._without_empty()

    def respelled(self, replacements: pa.Array) -> TokenizedTexts:
        """Replace each vocabulary entry, dropping words whose replacement is empty."""
        encoded = replacements.dictionary_encode()
        codes = RaggedArray(
            encoded.indices.to_numpy()[self.codes.values], self.codes.offsets
        )
        return TokenizedTexts(codes, encoded.dictionary)._without_empty()

    def normalized(self) -> TokenizedTexts:
        """Lowercase each word and strip leading and trailing punctuation."""
        return self.respelled(
            pc.utf8_trim(pc.utf8_lower(self.vocabulary), _PUNCTUATION)
        )

    def counts(self, text_mask: np.ndarray | None = None) -> np.ndarray:
        """Count occurrences of each vocabulary entry, optionally restricted to ``text_mask``."""
        codes = self.codes.values
        if text_mask is not None:
            codes = codes[np.repeat(text_mask, self.codes.sizes)]
        return np.bincount(codes, minlength=len(self.vocabulary))

    def positions_in(self, known_words: pa.Array) -> np.ndarray:
        """Return each vocabulary entry's index in a small array of distinct ``known_words``, or -1."""
        codes = (
            pc.index_in(known_words, value_set=self.vocabulary).fill_null(-1).to_numpy()
        )
        positions = np.full(len(self.vocabulary), -1)
        positions[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        return positions

    def hashed(self) -> RaggedArray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        return RaggedArray(
            hashes_of(self.vocabulary)[self.codes.values], self.codes.offsets
        )

    def _without_empty(self) -> TokenizedTexts:
        empty_code = pc.index(self.vocabulary, "").as_py()
        if empty_code < 0:
            return self
        is_nonempty = self.codes.values != empty_code
        codes = RaggedArray(
            self.codes.values[is_nonempty],
            sizes_to_offsets(self.codes.sums(is_nonempty)),
        )
        return TokenizedTexts(codes, self.vocabulary)


class WordIndex:
    """Hash index over a large, append-only word list, so lookups do not scan the list."""

    def __init__(self, words: pa.Array):
        self._spellings = RaggedArrayBuilder(np.uint8, np.int32)
        self._hashes = np.empty(0, np.uint64)
        self._positions = np.empty(0, np.int32)
        self.extend(words)

    @property
    def words(self) -> pa.Array:
        raw, offsets = map(pa.py_buffer, self._spellings.runs)
        return pa.StringArray.from_buffers(len(self._positions), offsets, raw)

    def extend(self, words: pa.Array) -> None:
        order, hashes, slots = self._places(words)
        self._hashes = np.insert(self._hashes, slots, hashes)
        self._positions = np.insert(
            self._positions, slots, len(self._positions) + order
        )
        self._spellings.extend(utf8_bytes(words))

    def positions(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the list, or -1. Hash matches are checked for collisions."""
        order, hashes, slots = self._places(words)
        positions = np.full(len(words), -1)
        while len(order) and len(self._hashes):
            hash_matches = self._hashes.take(slots, mode="clip") == hashes
            hash_matches &= slots < len(self._hashes)
            order = order[hash_matches]
            hashes = hashes[hash_matches]
            slots = slots[hash_matches]
            candidates = self._positions[slots]
            is_match = pc.equal(
                words.take(order), self.words.take(candidates)
            ).to_numpy(False)
            positions[order[is_match]] = candidates[is_match]
            order = order[~is_match]
            hashes = hashes[~is_match]
            slots = slots[~is_match] + 1
        return positions

    def _places(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = hashes_of(words)
        order = np.argsort(hashes)
        return order, hashes[order], np.searchsorted(self._hashes, hashes[order])


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    texts = texts.fill_null("")
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[
        0
    ].as_buffer()
    return RaggedArray(
        np.frombuffer(joined, np.uint8),
        sizes_to_offsets(pc.binary_length(texts).to_numpy()),
    )


def normalize_alphanumeric(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z and replace each non-alphanumeric ASCII character with a space."""
    raw = utf8_bytes(texts)
    normalized = np.frombuffer(
        raw.values.tobytes().translate(_ALPHANUMERIC_BYTES), np.uint8
    )
    return RaggedArray(normalized, raw.offsets).to_binary().view(pa.string())


def hashes_of(words: pa.Array) -> np.ndarray:
    """Hash each word by summing its 8-byte chunks, each mixed with its offset from the word's end."""
    sizes = pc.binary_length(words).to_numpy().astype(np.int64)
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[0]
    raw = joined.as_buffer().to_pybytes() + bytes(8)
    windows = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
    counts = (sizes + 7) // 8
    remaining_bytes = np.repeat(sizes, counts) - 8 * concat_ranges(
        np.zeros_like(counts), counts
    )
    chunks = windows[np.repeat(np.cumsum(sizes), counts) - remaining_bytes]
    chunks <<= (64 - 8 * np.minimum(remaining_bytes, 8)).view(np.uint64)
    mixed = splitmix64(chunks + splitmix64(remaining_bytes.view(np.uint64)))
    return RaggedArray(mixed, sizes_to_offsets(counts)).sums(mixed, np.uint64)


def hash_shingles(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of ``width`` consecutive word hashes, in order.

    A text with fewer than ``width`` words yields a single shingle, and an empty text yields none.
    """
    sizes = word_hashes.sizes
    starts = sizes_to_offsets(sizes + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], sizes)] = word_hashes.values
    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes *= _ODD_MULTIPLIER
        hashes += padded[shift : shift - width]
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    return RaggedArray(
        splitmix64(hashes[concat_ranges(starts[:-1], counts)]), sizes_to_offsets(counts)
    )


def minhash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate odd multipliers, each defining one MinHash permutation of the 32-bit hashes."""
    draws = splitmix64(
        np.arange(count, dtype=np.uint64) + splitmix64(np.array([seed + 1], np.uint64))
    )
    return draws.astype(np.uint32) | np.uint32(1)
