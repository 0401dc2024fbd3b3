"""MinHash signatures, LSH bands, and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit per MinHash sample. Samples shared by two sets cancel in the XOR of
their sketches, so all of its bits encode the few samples in which similar sets differ.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tallypoint.arguments import require_fraction, require_integer
from tallypoint.llm.words import RaggedArray, splitmix64, minhash_multipliers

_SHINGLES_PER_BATCH = 256


@dataclass(frozen=True)
class OddSketcher:
    """Builds sketches for finding sets with a Jaccard similarity of at least ``threshold``.

    For a pair exactly at the threshold, banding and sketch comparison each have a false negative
    rate of at most ``miss_chance``. The rate drops sharply for more similar pairs.
    """

    threshold: float
    samples: int = 320
    bits: int = 512
    miss_chance: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        require_integer("samples", self.samples, 1)
        require_fraction("miss_chance", self.miss_chance)
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, got {self.threshold}"
            )
        if self.bits <= 0 or self.bits % 64:
            raise ValueError(f"bits must be a positive multiple of 64, got {self.bits}")

    @property
    def band_rows(self) -> int:
        """The largest band size that satisfies ``miss_chance``, which minimizes false positives."""
        return max(
            (
                rows
                for rows in range(1, self.samples + 1)
                if (1 - self.threshold**rows) ** (self.samples // rows)
                <= self.miss_chance
            ),
            default=1,
        )

    @property
    def lowest_estimate(self) -> float:
        """The estimate cutoff whose false negative rate at the threshold is at most ``miss_chance``.

        Derived from the exact distribution of the XOR popcount: each sample differs with
        probability ``1 - threshold``, in which case it flips two random bits.
        """
        set_bit_fractions = np.arange(self.bits + 1) / self.bits

        def flip_random_bit(pmf: np.ndarray) -> np.ndarray:
            return np.roll(pmf * (1 - set_bit_fractions), 1) + np.roll(
                pmf * set_bit_fractions, -1
            )

        pmf = (set_bit_fractions == 0).astype(float)
        for _ in range(self.samples):
            pmf = self.threshold * pmf + (1 - self.threshold) * flip_random_bit(
                flip_random_bit(pmf)
            )
        max_popcount = np.searchsorted(np.cumsum(pmf), 1 - self.miss_chance)
        return float(self._similarity_at(max_popcount + 0.5))

    def minhashes(self, sets: RaggedArray) -> np.ndarray:
        """Return one MinHash signature per set of hashed shingles."""
        multipliers = minhash_multipliers(self.samples, self.seed)
        shingles = RaggedArray(
            (sets.values >> np.uint64(32)).astype(np.uint32) | 1, sets.offsets
        )
        signatures = np.full(
            (len(sets.sizes), self.samples), np.iinfo(np.uint32).max, np.uint32
        )
        for index, signature in enumerate(signatures):
            hashes = shingles.run(index)
            for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
                permuted = (
                    hashes[start : start + _SHINGLES_PER_BATCH, None] * multipliers
                )
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return signatures

    def bands(self, minhashes: np.ndarray) -> np.ndarray:
        """Return one row of LSH bucket keys per set."""
        rows = self.band_rows
        sample_hashes = self._tagged(minhashes)[:, : self.samples // rows * rows]
        return (
            sample_hashes.reshape(len(minhashes), -1, rows).sum(axis=2).view(np.int64)
        )

    def sketches(self, minhashes: np.ndarray) -> np.ndarray:
        """Return one row of 64-bit words per set; each bit is the parity of samples hashed to it."""
        n_sets = len(minhashes)
        positions = (self._tagged(minhashes) % np.uint64(self.bits)).astype(np.int64)
        positions += self.bits * np.arange(n_sets)[:, None]
        flip_counts = np.bincount(positions.ravel(), minlength=n_sets * self.bits)
        return (
            np.packbits(flip_counts & 1)
            .view(np.uint64)
            .reshape(n_sets, self.bits // 64)
        )

    def similarities(self, sketches: np.ndarray) -> np.ndarray:
        """Estimate pairwise Jaccard similarities from the sketches."""
        popcounts = np.bitwise_count(sketches[:, None] ^ sketches).sum(axis=2)
        return self._similarity_at(popcounts)

    def _similarity_at(self, popcounts: np.ndarray) -> np.ndarray:
        clamped = np.maximum(
            1 - 2 * popcounts / self.bits, math.exp(-4 * self.samples / self.bits)
        )
        return 1 + self.bits / (4 * self.samples) * np.log(clamped)

    def _tagged(self, minhashes: np.ndarray) -> np.ndarray:
        """Hash each sample together with its index in the signature."""
        return splitmix64(
            minhashes + (np.arange(self.samples, dtype=np.uint64) << np.uint64(32))
        )
