"""Shingle sets and their circulant MinHash signatures (Li and Li, 2022).

Classic MinHash needs one permutation per signature value. Here an initial permutation removes any structure in the set,
and circular shifts of a second permutation produce all the values, so they are read from contiguous memory.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tidegauge.llm.batches import hash_ngrams, mix64, count_values, hash_words

UNIVERSE_BITS = 22
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and locality-sensitive hashing (LSH) parameters for near-duplicate detection.

    Texts are ASCII-lowercased and split on ASCII whitespace. Each document is represented by the set of 64-bit hashes
    of its shingles. A text shorter than one shingle produces a single shingle of all its words.

    Attributes:
        shingle_words: Words per shingle.
        min_percent: Minimum Jaccard similarity, in percent, for two sets to be near-duplicates.
        miss_rate: Probability that a pair exactly at the threshold shares no band. Determines the number of bands.
        band_size: Signature values per band. Reduce it for lower thresholds, or the number of bands grows very large.
        seed: Random seed for the two permutations.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-7
    band_size: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.band_size) < 1
            or not 0 < self.min_percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "sizes must be at least 1, min_percent from 1 to 100, and miss_rate between 0 and 1"
            )

    @cached_property
    def bands(self) -> int:
        """Bands per signature; 41 with the defaults."""
        band_miss_prob = 1 - (self.min_percent / 100) ** self.band_size
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The first permutation, and a view of the second whose column ``k`` is circularly shifted by ``k``."""
        rng = np.random.RandomState(self.seed)
        signature_length = self.bands * self.band_size
        first, second = (
            rng.permutation(np.arange(1 << UNIVERSE_BITS, dtype=np.int32))
            for _ in range(2)
        )
        return first, sliding_window_view(
            np.concatenate([second, second[: signature_length - 1]]), signature_length
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words, offsets = hash_words(pc.ascii_lower(texts))
        shingles = hash_ngrams(words, self.shingle_words)
        return [
            (
                count_values(shingles[start : end - self.shingle_words + 1])[0]
                if end - start >= self.shingle_words
                else hash_ngrams(words[start:end], max(end - start, 1))
            )
            for start, end in pairwise(offsets.tolist())
        ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Permute a set once, then take its minimum under each circular shift of the second permutation."""
        first, shifts = self.permutations
        positions = first[shingles >> (64 - UNIVERSE_BITS)]
        minima = np.full(shifts.shape[1], 1 << UNIVERSE_BITS, np.int32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            np.minimum(
                minima,
                shifts[positions[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=minima,
            )
        return minima

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Compute an LSH bucket key per signature and band. Equal values in different bands get different keys."""
        salted = mix64(signatures + (np.arange(signatures.shape[1]) << 32))
        return hash_ngrams(
            salted.reshape(-1, self.band_size).T, self.band_size
        ).reshape(-1, self.bands)
