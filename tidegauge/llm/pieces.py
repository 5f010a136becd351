"""Cached tokenization that encodes a corpus's distinct words instead of every occurrence.

Byte-level tokenizers split text with ``SPLIT_PATTERN`` and encode each match independently. No match crosses from
non-whitespace into whitespace, so splitting at those boundaries does not change the token ids. Most of the resulting
pieces are cache hits.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidegauge.llm.batches import SPACE, as_lists, pack, unpack

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_CACHED_PIECES = 500_000
# Longer pieces rarely recur, and evicting them also bounds the cache size in bytes.
_MAX_CACHED_BYTES = 32


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space or newline that follows a visible character. Return the pieces and per-text offsets."""
    content, text_offsets = unpack(texts)
    is_split = np.append((content == SPACE) | (content == ord("\n")), False)
    splits = np.flatnonzero(is_split)
    last, second_last, third_last = (
        content.take(splits - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, whitespace is one byte up to 0x20, two bytes starting with 0xC2, or three starting with 0xE1 to 0xE3.
    is_split[splits] = (
        (last > SPACE)
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )
    is_split[text_offsets] = True
    splits = np.flatnonzero(is_split)
    return pack(content, splits).view(pa.string()), np.searchsorted(
        splits, text_offsets
    )


class PieceEncoder:
    """Encodes batches of texts, caching the token ids of at most ``capacity`` pieces between batches."""

    def __init__(
        self,
        encode_pieces: Callable[[pa.Array], pa.ListArray],
        capacity: int = MAX_CACHED_PIECES,
    ) -> None:
        self._encode_pieces = encode_pieces
        self._capacity = capacity
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        pieces, offsets = split_into_pieces(texts)
        dict_array = pc.dictionary_encode(pieces)
        cache_indices = self._entries_of(dict_array.dictionary)[
            dict_array.indices.to_numpy()
        ]
        encoded = self._ids.take(cache_indices)
        np.add.at(self._uses, cache_indices, 1)
        if (
            len(self._pieces) > self._capacity
            or self._pieces.nbytes > self._capacity * _MAX_CACHED_BYTES
        ):
            self._keep_most_used(self._capacity * 2 // 3)
        return as_lists(encoded.values, encoded.offsets.to_numpy()[offsets])

    def _entries_of(self, pieces: pa.Array) -> np.ndarray:
        """Return each piece's cache index, encoding and caching any misses. ``pieces`` must be distinct."""
        # Building the hash table on the batch and probing with the cache needs a far smaller table than the reverse.
        batch_indices = pc.index_in(self._pieces, pieces)
        cache_indices = np.full(len(pieces), -1, np.int32)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_pieces(pieces.take(misses))]
        )
        self._pieces = pa.concat_arrays([self._pieces, pieces.take(misses)])
        self._uses = np.append(self._uses, np.zeros_like(misses))
        return cache_indices

    def _keep_most_used(self, max_entries: int) -> None:
        eligible = np.flatnonzero(
            pc.binary_length(self._pieces).to_numpy() <= _MAX_CACHED_BYTES
        )
        retained = np.sort(
            eligible[
                np.argsort(self._uses[eligible], kind="stable")[::-1][:max_entries]
            ]
        )
        self._pieces, self._ids, self._uses = (
            self._pieces.take(retained),
            self._ids.take(retained),
            self._uses[retained],
        )
