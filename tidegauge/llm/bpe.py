"""Byte-level BPE encoding and decoding from a token rank file.

Pre-tokens are encoded in two stages. A minimal perfect hash looks up those already in the vocabulary. The rest are
merged from their bytes, using a linked list of segments and a min-heap of adjacent pairs ordered by rank.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from tidegauge.llm.batches import as_lists, lengths_to_offsets, pack, unpack
from tidegauge.llm.columns import arrow_batch_udf, sanitize_text
from tidegauge.llm.perfect_hash import PerfectHash
from tidegauge.llm.pieces import SPLIT_PATTERN, PieceEncoder
from tidegauge.llm.runtime import prepare_workers

# The vocabulary is broadcast and takes about 50 MB at this size.
MAX_TOKENS = 1 << 20
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local file with a base64 token and its rank on each line."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class Vocabulary:
    """A byte-level BPE vocabulary in which each token's rank is also its ID."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        if (
            len(token_by_rank) < len(ranks)
            or min(token_by_rank) < 0
            or max(token_by_rank) >= MAX_TOKENS
        ):
            raise ValueError(f"ranks must be distinct and lie in 0..{MAX_TOKENS - 1}")
        self._ranks = dict(ranks)
        self._tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )
        self._slot_of = PerfectHash(list(ranks))
        self._rank_in_slot = np.empty(len(ranks), np.int32)
        self._rank_in_slot[self._slot_of(list(ranks))] = list(ranks.values())

    @cached_property
    def encode(self) -> PieceEncoder:
        """The encoder that maps each text in an array to its token IDs."""
        return PieceEncoder(self._encode_pieces)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes, or null if the list is null or contains a null or unknown ID."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        data, byte_offsets = unpack(tokens)
        null_offsets = np.searchsorted(
            pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
        )
        return pc.if_else(
            pc.and_(ids.is_valid(), np.diff(null_offsets) == 0),
            pack(data, byte_offsets[offsets]),
            None,
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        matches = list(
            map(
                regex.compile(SPLIT_PATTERN).findall,
                pieces.to_numpy(zero_copy_only=False),
            )
        )
        pretokens = list(map(str.encode, chain.from_iterable(matches)))
        ranks = self._rank_in_slot[self._slot_of(pretokens)]
        in_vocab = pc.equal(
            self._tokens.take(ranks), pa.array(pretokens, pa.binary())
        ).to_numpy(zero_copy_only=False)
        ids = [
            (rank,) if is_token else self._merge(pretoken)
            for pretoken, rank, is_token in zip(
                pretokens, ranks.tolist(), in_vocab.tolist()
            )
        ]
        offsets = lengths_to_offsets(list(map(len, ids)))[
            lengths_to_offsets(list(map(len, matches)))
        ]
        return as_lists(np.fromiter(chain.from_iterable(ids), np.int32), offsets)

    def _merge(self, pretoken: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair (leftmost on ties) until no pair is in the vocabulary."""
        get_rank = self._ranks.get
        num_bytes = len(pretoken)
        # Segments are indexed by start offset. A next pointer of 0 marks a segment merged into its left neighbour.
        next_start = list(range(1, num_bytes + 2))
        prev_start = list(range(-1, num_bytes))
        pair_heap = [
            (rank, start, start + 2)
            for start in range(num_bytes - 1)
            if (rank := get_rank(pretoken[start : start + 2])) is not None
        ]
        heapify(pair_heap)
        while pair_heap:
            _, start, end = heappop(pair_heap)
            middle = next_start[start]
            if not middle or next_start[middle] != end:
                continue
            next_start[start], next_start[middle], prev_start[end] = end, 0, start
            if (
                start
                and (rank := get_rank(pretoken[prev_start[start] : end])) is not None
            ):
                heappush(pair_heap, (rank, prev_start[start], end))
            if (
                end < num_bytes
                and (rank := get_rank(pretoken[start : next_start[end]])) is not None
            ):
                heappush(pair_heap, (rank, start, next_start[end]))
        ids, start = [], 0
        while start < num_bytes:
            ids.append(get_rank(pretoken[start : next_start[start]]))
            start = next_start[start]
        return ids


class BytePairCodec:
    """Column functions for BPE encoding and decoding with one vocabulary, matching tiktoken without special tokens.

    They run row by row without a shuffle and accept texts of any length, so duplicate rows, extra columns and empty
    DataFrames need no special handling. Null text is treated as empty, and empty text produces no token IDs.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]) -> None:
        prepare_workers(spark)
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(ranks))

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as arrays of token IDs."""
        vocabulary = self._vocabulary

        @arrow_batch_udf(_TOKEN_IDS_TYPE)
        def encode(texts: pa.Array) -> pa.Array:
            return vocabulary.value.encode(texts)

        return encode(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to bytes, or null if the array is null or contains a null or unknown ID."""
        vocabulary = self._vocabulary

        @arrow_batch_udf(pa.binary())
        def decode(id_lists: pa.Array) -> pa.Array:
            return vocabulary.value.decode(id_lists)

        return decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single Python UDF call, returning a struct of ``ids`` and ``decoded`` bytes."""
        vocabulary = self._vocabulary

        @arrow_batch_udf(pa.struct({"ids": _TOKEN_IDS_TYPE, "decoded": pa.binary()}))
        def round_trip(texts: pa.Array) -> pa.Array:
            ids = vocabulary.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, vocabulary.value.decode(ids)], ["ids", "decoded"]
            )

        return round_trip(sanitize_text(text))
