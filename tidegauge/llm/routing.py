"""Find candidate duplicate fragments and route them to the reference shards they may match.

The hashes of all word windows are packed into blocks and grouped in a single shuffle. When a hash occurs in several
documents, each gets a match candidate: for later documents it identifies the shard to query, and for the earliest it
marks the window as reference text. Fragments are then extracted from the documents based on these candidates. False
positives only cost time, because fragments are compared word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from tidegauge.llm.batches import (
    SPACE,
    as_bytes,
    iter_batches,
    hash_ngrams,
    pack,
    ranges,
    iter_rows,
    find_run_starts,
    mix64,
    count_values,
    unpack,
    hash_words,
)
from tidegauge.llm.columns import ROW_KEY, row_key_columns, to_spark_type, sanitize_text
from tidegauge.llm.runtime import checkpoint_and_release_shuffles
from tidegauge.operators.frames import get_parallelism

# Input text per bucket. Its windows are compared in memory, which takes about 80 MB per worker.
_BUCKET_BYTES = 5 << 20
_MIN_TASK_BYTES = 128 << 10
# Candidate bit layout: the high 32 bits of the window hash, 31 bits for the shard, and a 1-bit reference flag.
_HASH_MASK = np.uint64(0xFFFFFFFF00000000)
# Pairs of a document id and a 64-bit value (a hash or a candidate) are shuffled as two packed arrays per row.
_BLOCKS_SCHEMA = "bucket int, doc_ids binary, values binary"


class Fragment(NamedTuple):
    """Consecutive words of a document: either reference text for its own shard, or a query to match against a shard."""

    shard: int
    is_reference: bool
    doc_id: int
    text_key: int
    start: int
    words: bytes


_FRAGMENTS_SCHEMA = pa.schema(
    zip(Fragment._fields, ["int64", "bool", "int64", "int64", "int64", "binary"])
)


def route_fragments(docs_df: DataFrame, min_words: int, shard_bytes: int) -> DataFrame:
    """Return ``Fragment`` rows, routing each window seen in an earlier document to the shard of one such document."""
    texts_df = docs_df.where(col("doc_id").isNotNull()).select(
        *row_key_columns(), sanitize_text().alias("text")
    )
    total_bytes = docs_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_tasks = min(
        get_parallelism(docs_df.sparkSession), math.ceil(total_bytes / _MIN_TASK_BYTES)
    )
    n_buckets = n_tasks * math.ceil(total_bytes / _BUCKET_BYTES / n_tasks)
    n_shards = min(math.ceil(total_bytes / shard_bytes), 1 << 31)

    def group_by_bucket(blocks: DataFrame) -> GroupedData:
        return blocks.repartitionById(n_tasks, "bucket").groupBy("bucket")

    partition_hashes = partial(
        _partition_window_hashes, min_words=min_words, buckets=n_buckets
    )
    windows_df = texts_df.drop("text_key").mapInArrow(partition_hashes, _BLOCKS_SCHEMA)
    candidates_df = checkpoint_and_release_shuffles(
        group_by_bucket(windows_df).applyInArrow(
            lambda blocks: _find_match_candidates(blocks, n_shards, n_buckets),
            _BLOCKS_SCHEMA,
        )
    )
    candidate_docs_df = texts_df.join(
        group_by_bucket(candidates_df).applyInArrow(
            _group_candidates_by_document, "doc_id long, leads binary"
        ),
        "doc_id",
    )
    return candidate_docs_df.mapInArrow(
        partial(_extract_fragments, min_words=min_words),
        to_spark_type(_FRAGMENTS_SCHEMA),
    )


def find_word_offsets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of each word."""
    content = np.frombuffer(b" %b " % text, np.uint8)
    is_whitespace = (content == SPACE) | (
        (content >= ord("\t")) & (content <= ord("\r"))
    )
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    return boundaries[::2], boundaries[1::2]


def _to_blocks(
    keys: np.ndarray, buckets: int, doc_ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack (doc_id, value) pairs into one block per bucket, partitioning on the high 32 bits of their hash keys."""
    bucket_ids = (keys >> 32).astype(np.uint32) % np.uint32(buckets)
    # Keep equal ids adjacent so that they compress well in the shuffle.
    order = np.argsort(bucket_ids.astype(np.int64) << 32 | doc_ids & 0xFFFFFFFF)
    starts = find_run_starts(bucket_ids := bucket_ids[order])
    offsets = np.append(starts, len(order))
    columns = [
        bucket_ids[starts].astype(np.int32),
        pack(doc_ids[order], offsets),
        pack(values[order], offsets),
    ]
    return pa.record_batch(columns, ["bucket", "doc_ids", "values"])


def _from_blocks(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    doc_ids, _ = unpack(blocks["doc_ids"].combine_chunks(), np.int64)
    return doc_ids, unpack(blocks["values"].combine_chunks(), np.uint64)[0]


def _find_first_occurrences(
    doc_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort windows by hash and return the distinct hashes, the earliest document id for each, and the duplicates.

    Duplicates are occurrences in later documents, returned as document ids and indices into the distinct hashes.
    """
    order = np.argsort(hashes)
    doc_ids, hashes = doc_ids[order], hashes[order]
    starts = find_run_starts(hashes)
    first_doc_ids = np.minimum.reduceat(doc_ids, starts)
    hash_indices = np.repeat(
        np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(hashes))
    )
    is_duplicate = doc_ids > first_doc_ids[hash_indices]
    return (
        hashes[starts],
        first_doc_ids,
        doc_ids[is_duplicate],
        hash_indices[is_duplicate],
    )


def _partition_window_hashes(
    batches: Iterator[pa.RecordBatch], min_words: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack each batch's window hashes into one block per bucket.

    For each hash, only the batch's earliest document goes to the unsalted bucket. Any earlier document is enough to
    confirm a duplicate, so the others are grouped with that one in a bucket salted with its id. This prevents frequent
    passages from skewing a bucket.
    """
    for batch in batches:
        word_hashes, offsets = hash_words(batch["text"])
        window_counts = np.maximum(np.diff(offsets) - min_words + 1, 0)
        window_hashes = hash_ngrams(word_hashes, min_words)[
            ranges(offsets[:-1], window_counts)
        ]
        hashes, first_doc_ids, dup_doc_ids, dup_indices = _find_first_occurrences(
            np.repeat(batch["doc_id"].to_numpy(), window_counts), window_hashes
        )
        reference_indices = dup_indices[find_run_starts(dup_indices)]
        salted_indices = np.concatenate([reference_indices, dup_indices])
        yield _to_blocks(hashes, buckets, first_doc_ids, hashes)
        doc_ids = np.concatenate([first_doc_ids[reference_indices], dup_doc_ids])
        yield _to_blocks(
            hashes[salted_indices] + mix64(first_doc_ids[salted_indices]),
            buckets,
            doc_ids,
            hashes[salted_indices],
        )


def _find_match_candidates(blocks: pa.Table, n_shards: int, buckets: int) -> pa.Table:
    """Return match candidates for one bucket's duplicate windows, in blocks partitioned by document."""
    hashes, first_doc_ids, dup_doc_ids, dup_indices = _find_first_occurrences(
        *_from_blocks(blocks)
    )
    candidates = (
        hashes[dup_indices] & _HASH_MASK
        | (mix64(first_doc_ids[dup_indices]) % n_shards) << 1
    )
    starts = find_run_starts(dup_indices)
    doc_ids = np.concatenate([dup_doc_ids, first_doc_ids[dup_indices[starts]]])
    candidates = np.concatenate([candidates, candidates[starts] | 1])
    order = np.argsort(mix64(doc_ids) + candidates)
    distinct = order[find_run_starts(doc_ids[order], candidates[order])]
    return pa.table(
        _to_blocks(
            mix64(doc_ids[distinct]), buckets, doc_ids[distinct], candidates[distinct]
        )
    )


def _group_candidates_by_document(blocks: pa.Table) -> pa.Table:
    """Aggregate one bucket's match candidates into one row per document."""
    doc_ids, candidates = _from_blocks(blocks)
    order = np.argsort(doc_ids)
    starts = find_run_starts(doc_ids := doc_ids[order])
    return pa.table(
        {
            "doc_id": doc_ids[starts],
            "leads": pack(candidates[order], np.append(starts, len(order))),
        }
    )


def _extract_fragments(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Extract a fragment for each run of consecutive windows whose candidates share a shard and reference flag."""

    def iter_fragments(batch: pa.RecordBatch) -> Iterator[Fragment]:
        word_hashes, offsets = hash_words(batch["text"])
        all_window_hashes = hash_ngrams(word_hashes, min_words) & _HASH_MASK
        rows = zip(
            iter_rows([batch.select(ROW_KEY)]),
            as_bytes(batch["text"]),
            as_bytes(batch["leads"]),
        )
        for (key, text, candidates), first_word, n_words in zip(
            rows, offsets, np.diff(offsets)
        ):
            window_hashes = all_window_hashes[
                first_word : first_word + max(n_words - min_words + 1, 0)
            ]
            word_starts, word_ends = find_word_offsets(text)
            for routing_key, start, n_windows in _iter_window_runs(
                window_hashes, np.frombuffer(candidates, np.uint64)
            ):
                words = text[
                    word_starts[start] : word_ends[start + n_windows + min_words - 2]
                ]
                yield Fragment(
                    routing_key >> 1, bool(routing_key & 1), *key, start, words
                )

    for batch in batches:
        # Duplicate rows produce identical fragments. Deduplicate them, since one result applies to all copies.
        yield from iter_batches(
            dict.fromkeys(iter_fragments(batch)), _FRAGMENTS_SCHEMA, 2000
        )


def _iter_window_runs(
    window_hashes: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Return the routing key (a candidate's low 32 bits), first window and window count of each run in a document."""
    candidates, _ = count_values(candidates)
    indexed_hashes = np.sort(
        window_hashes | np.arange(len(window_hashes), dtype=np.uint64)
    )
    match_starts = np.searchsorted(indexed_hashes, candidates & _HASH_MASK)
    match_counts = (
        np.searchsorted(indexed_hashes, candidates | ~_HASH_MASK, "right")
        - match_starts
    )
    routed_windows, _ = count_values(
        np.repeat(candidates << 32, match_counts)
        | indexed_hashes[ranges(match_starts, match_counts)] & ~_HASH_MASK
    )
    starts = find_run_starts(
        routed_windows - np.arange(len(routed_windows), dtype=np.uint64)
    )
    lengths = np.diff(starts, append=len(routed_windows))
    return zip(
        (routed_windows[starts] >> 32).tolist(),
        (routed_windows[starts] & ~_HASH_MASK).tolist(),
        lengths.tolist(),
    )
