"""Minimal perfect hashing with the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np

from tidegauge.llm.batches import hash_strings, find_run_starts, mix64

_SEED_BATCH_SIZE = 32


class PerfectHash:
    """Maps ``n`` distinct strings to unique slots in ``range(n)``. Unknown strings map to an arbitrary slot.

    Keys are hashed into buckets averaging two keys each. A bucket stores the seed that maps its keys to free slots.
    A singleton bucket stores its key's slot directly, encoded as a negative number.
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        hashes = hash_strings(keys)
        if not keys or len(set(hashes.tolist())) < len(keys):
            raise ValueError(
                "a perfect hash needs at least one key, and no two with the same 64-bit hash"
            )
        self._size = len(keys)
        self._entries = np.zeros(self._size // 2 + 1, np.int32)
        hashes = hashes[np.argsort(self._bucket(hashes))]
        buckets = sorted(
            np.split(hashes, find_run_starts(self._bucket(hashes))[1:]),
            key=len,
            reverse=True,
        )
        is_free = np.ones(self._size, bool)
        for bucket in buckets:
            if len(bucket) > 1:
                self._entries[self._bucket(bucket[0])] = self._place(bucket, is_free)
        singleton_hashes = np.array(
            [bucket[0] for bucket in buckets if len(bucket) == 1], np.uint64
        )
        self._entries[self._bucket(singleton_hashes)] = ~np.flatnonzero(is_free)

    def __call__(self, keys: Sequence[bytes]) -> np.ndarray:
        hashes = hash_strings(keys)
        entries = self._entries[self._bucket(hashes)]
        return np.where(entries < 0, ~entries, self._displace(hashes, entries))

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return hashes % len(self._entries)

    def _displace(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix64(hashes ^ seeds.astype(np.uint64)) % self._size).astype(np.int64)

    def _place(self, bucket: np.ndarray, is_free: np.ndarray) -> int:
        for first_seed in count(0, _SEED_BATCH_SIZE):
            slots = np.sort(
                self._displace(
                    bucket,
                    np.arange(first_seed, first_seed + _SEED_BATCH_SIZE)[:, None],
                )
            )
            is_valid_seed = is_free[slots].all(axis=1) & (
                slots[:, 1:] != slots[:, :-1]
            ).all(axis=1)
            if is_valid_seed.any():
                is_free[slots[is_valid_seed.argmax()]] = False
                return first_seed + is_valid_seed.argmax()
