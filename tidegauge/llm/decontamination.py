"""Benchmark contamination detection by fuzzy matching with a q-gram filter (Rasmussen, Stoye and Myers, 2006).

If a passage of ``m`` characters occurs with at most ``k`` edits, then at least ``m + 1 - q * (k + 1)`` of its q-grams
are preserved, all within ``k + 1`` adjacent diagonals. Shared q-grams are counted in overlapping diagonal bands, wide
enough that any such match falls entirely within one. Bands that reach the hit threshold are verified by banded
alignment, so the filter has no false negatives and its false positives only cost time.

Most hits come from a few frequent q-grams. Each passage excludes its most frequent q-grams from the index and lowers
its threshold by the same number, which does not affect recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    pmod,
    sort_array,
    xxhash64,
)

from tidegauge.llm.batches import (
    as_lists,
    lengths_to_offsets,
    casefold_code_points,
    get_casefold_offsets,
    hash_ngrams,
    ranges,
    find_run_starts,
    count_values,
)
from tidegauge.llm.columns import (
    ROW_KEY,
    arrow_batch_udf,
    row_key_columns,
    to_spark_type,
    sanitize_text,
    join_on_row_key,
)
from tidegauge.llm.runtime import prepare_workers, checkpoint_and_release_shuffles
from tidegauge.operators.frames import union_all

_LEAK = pa.struct(
    {
        "item_id": pa.int64(),
        **dict.fromkeys(["edits", "passage_chars", "start", "end"], pa.int32()),
    }
)
# The Unicode categories that are compared: letters, marks and numbers.
_COMPARED = "LMN"
# Batch size limits that bound the memory used by each search step.
_CHARS_AT_ONCE = 1 << 16
_HITS_AT_ONCE = 1 << 21
_BANDS_AT_ONCE = 1 << 11
# Number of passage characters to align before pruning the bands that exceed their edit budget.
_ROWS_AT_ONCE = 8


@dataclass(frozen=True)
class MatchTolerance:
    """Leak matching thresholds. Texts are case-folded, and runs of punctuation and spaces collapse to one space.

    Attributes:
        edit_percent: Insertions, deletions and substitutions allowed per 100 characters of a passage. Reduced for
            short passages where needed to preserve at least one q-gram.
        passage_chars: Items at least twice this long are split into passages of one to two times this length with
            50% overlap, so partial leaks are also detected. A shorter item is a single passage.
        min_chars: Minimum item length. Shorter items are ignored because they match by chance.
        q: Characters per q-gram.
    """

    edit_percent: int = 10
    passage_chars: int = 100
    min_chars: int = 30
    q: int = 8

    def __post_init__(self) -> None:
        if (
            not 1 <= self.q <= min(self.min_chars, self.passage_chars)
            or not 0 <= self.edit_percent < 100
        ):
            raise ValueError(
                "q must be from 1 to min_chars and passage_chars, and edit_percent from 0 to 99"
            )

    def passages(self, item: str) -> list[np.ndarray]:
        """Split a benchmark item into passages of normalized code points."""
        code_points = normalize(item)
        if len(code_points) < self.min_chars:
            return []
        n_segments = 2 * max(len(code_points) // self.passage_chars, 1)
        boundaries = [len(code_points) * i // n_segments for i in range(n_segments + 1)]
        return [
            code_points[start:end] for start, end in zip(boundaries, boundaries[2:])
        ]

    def budget(self, length: int) -> int:
        """Return the maximum edit distance allowed for a passage of the given length."""
        return min(length * self.edit_percent // 100, length // self.q - 1)


def normalize(text: str) -> np.ndarray:
    """Convert a text to the normalized code points used for matching."""
    return casefold_code_points(text, _COMPARED)[1:-1]


class PassageIndex:
    """A hash index over the q-grams of benchmark passages."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], tolerance: MatchTolerance
    ) -> None:
        passages = [
            (item_idx, passage)
            for item_idx, (_, text) in enumerate(items)
            for passage in tolerance.passages(text)
        ]
        self._q = tolerance.q
        self._item_ids = pa.array([item_id for item_id, _ in items], pa.int64())
        self._item = np.array([item_idx for item_idx, _ in passages], np.int64)
        self._length = np.array([len(passage) for _, passage in passages], np.int32)
        self._budget = np.array(
            [tolerance.budget(length) for length in self._length.tolist()], np.int32
        )
        min_shared_grams = self._length + 1 - self._q * (self._budget + 1)
        n_excluded = min_shared_grams // 3
        self._needed = min_shared_grams - n_excluded
        self._characters = np.concatenate(
            [np.zeros(0, np.uint32), *(passage for _, passage in passages)]
        )
        self._start = lengths_to_offsets(self._length)[:-1]
        # Diagonals are binned into strips. Each band spans two strips, with a stride of one strip.
        self._strip = int(self._budget.max(initial=0)) + 1
        self._reach = int(self._length.max(initial=0)) + self._strip

        n_grams = self._length - self._q + 1
        positions = ranges(self._start, n_grams)
        grams = hash_ngrams(self._characters.astype(np.uint64), self._q)[positions]
        passage_ids, (unique_grams, gram_counts) = np.repeat(
            np.arange(len(passages)), n_grams
        ), count_values(grams)
        frequency_order = np.lexsort(
            (gram_counts[np.searchsorted(unique_grams, grams)], passage_ids)
        )
        indexed = frequency_order[
            ranges(lengths_to_offsets(n_grams)[:-1], n_grams - n_excluded)
        ]
        order = indexed[np.argsort(grams[indexed])]
        self._gram = grams[order]
        self._passage = passage_ids[order]
        self._offset = positions[order] - self._start[self._passage]
        self._shift = 64 - (16 * len(grams) + 1).bit_length()
        slot_counts = np.bincount(
            (self._gram >> self._shift).view(np.int64),
            minlength=1 << (64 - self._shift),
        )
        self._slot_start = lengths_to_offsets(slot_counts).astype(np.int32)
        self._slot_used = slot_counts > 0

    def search(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the items leaked in each text, with the edit distance, passage length and span of each best match."""
        # Separate the texts with padding that never matches and is too long for a band to span.
        padding = np.zeros(self._reach + 2 * self._strip, np.uint32)
        parts = [part for text in texts for part in (padding, normalize(text))]
        code_points = np.concatenate([*parts, padding])
        part_offsets = lengths_to_offsets(list(map(len, parts)))
        passage_ids, diagonals = np.hstack(
            list(self._bands(code_points, 0, len(code_points)))
        )
        alignments = np.zeros((len(passage_ids), 3), np.int64)
        for batch in (
            slice(i, i + _BANDS_AT_ONCE)
            for i in range(0, len(passage_ids), _BANDS_AT_ONCE)
        ):
            alignments[batch] = self._align(
                code_points, passage_ids[batch], diagonals[batch]
            )
        is_match = alignments[:, 0] <= self._budget[passage_ids]
        text_idx, (edits, start, end) = (
            np.searchsorted(part_offsets[2::2], diagonals[is_match]),
            alignments[is_match].T,
        )
        item_idx = self._item[passage_ids[is_match]]
        length = self._length[passage_ids[is_match]]
        order = np.lexsort((end, start, -length, edits, item_idx, text_idx))
        best = order[find_run_starts(text_idx[order], item_idx[order])]
        offsets = np.searchsorted(text_idx[best], np.arange(len(texts) + 1))
        spans = _to_original_spans(
            texts,
            np.stack([start[best], end[best]]) - part_offsets[1::2][text_idx[best]],
            offsets,
        )
        fields = [
            self._item_ids.take(item_idx[best]),
            edits[best].astype(np.int32),
            length[best],
            *spans,
        ]
        return as_lists(pa.StructArray.from_arrays(fields, type=_LEAK), offsets)

    def _bands(
        self, code_points: np.ndarray, start: int, end: int
    ) -> Iterator[np.ndarray]:
        """Yield the passage ids and first diagonals of candidate bands for matches starting in ``start:end``."""
        if end - start <= _CHARS_AT_ONCE:
            grams = hash_ngrams(
                code_points[start : end + self._reach].astype(np.uint64), self._q
            )
            slots = (grams >> self._shift).view(np.int64)
            positions = np.flatnonzero(self._slot_used.take(slots))
            slot_starts = self._slot_start[slots[positions]]
            counts = self._slot_start[slots[positions] + 1] - slot_starts
            if counts.sum() <= _HITS_AT_ONCE or end - start <= self._reach:
                entries = ranges(slot_starts, counts)
                positions = np.repeat(positions, counts)
                is_hit = self._gram[entries] == grams[positions]
                passage_ids, diagonals = self._count(entries[is_hit], positions[is_hit])
                yield np.stack([passage_ids, start + diagonals])
                return
        middle = (start + end) // 2
        yield from self._bands(code_points, start, middle)
        yield from self._bands(code_points, middle, end)

    def _count(
        self, entries: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bands that reach the q-gram hit threshold, including those whose first strip is empty."""
        strip_ids = (positions - self._offset[entries] + self._reach) // self._strip
        strip_keys, hits = count_values(self._passage[entries] << 32 | strip_ids)
        adjacent = np.flatnonzero(strip_keys[1:] == strip_keys[:-1] + 1)
        band_hits = hits.copy()
        has_previous = np.zeros(len(hits), bool)
        band_hits[adjacent] += hits[adjacent + 1]
        has_previous[adjacent + 1] = True
        min_hits = self._needed[strip_keys >> 32]
        bands = np.concatenate(
            [
                strip_keys[band_hits >= min_hits],
                strip_keys[~has_previous & (hits >= min_hits)] - 1,
            ]
        )
        return bands >> 32, (bands & 0xFFFFFFFF) * self._strip - self._reach

    def _align(
        self, code_points: np.ndarray, passage_ids: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return one row per band: the minimum edit distance of its passage, and the start and end of the first match
        at that distance. If there is no match, the reported distance exceeds the edit budget.
        """
        alignments = np.full((len(passage_ids), 3), self._strip)
        # Costs are encoded as edits * width + starting diagonal, so divmod recovers both.
        width = 2 * self._strip
        active = np.arange(len(passage_ids))
        costs = np.tile(np.arange(width, dtype=np.int32)[:, None], len(passage_ids))
        for first_row in count(0, _ROWS_AT_ONCE):
            active_passages = passage_ids[active]
            positions = np.arange(first_row, first_row + _ROWS_AT_ONCE + width)[:, None]
            text_chars = code_points.take(diagonals[active] + positions, mode="clip")
            remaining = self._length[active_passages] - first_row
            for row, passage_chars in enumerate(
                self._characters.take(
                    self._start[active_passages] + positions[:_ROWS_AT_ONCE],
                    mode="clip",
                )
            ):
                costs = _update_edit_costs(
                    costs, text_chars[row : row + width] != passage_chars
                )
                if len(finished := np.flatnonzero(remaining == row + 1)):
                    band_ids = active[finished]
                    final_costs = costs[:, finished]
                    (min_edits, start), end = np.divmod(
                        final_costs.min(axis=0), width
                    ), first_row + row + 1 + final_costs.argmin(axis=0)
                    alignments[band_ids] = np.column_stack(
                        [
                            min_edits,
                            diagonals[band_ids] + start,
                            diagonals[band_ids] + end,
                        ]
                    )
            still_active = (remaining > _ROWS_AT_ONCE) & (
                costs.min(axis=0) // width <= self._budget[active_passages]
            )
            active = active[still_active]
            costs = costs.compress(still_active, axis=1)
            if not len(active):
                return alignments


def _update_edit_costs(costs: np.ndarray, mismatches: np.ndarray) -> np.ndarray:
    """Advance the costs per diagonal and band by one passage character (match, substitution, deletion or insertion)."""
    edit_cost = np.int32(len(costs))
    next_costs = costs + edit_cost * mismatches
    np.minimum(next_costs[:-1], costs[1:] + edit_cost, out=next_costs[:-1])
    for n_inserted in (1 << power for power in range((len(costs) - 1).bit_length())):
        np.minimum(
            next_costs[n_inserted:],
            next_costs[:-n_inserted] + edit_cost * n_inserted,
            out=next_costs[n_inserted:],
        )
    return next_costs


def _to_original_spans(
    texts: Sequence[str], spans: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Map spans in normalized texts back to the originals. ``offsets[i:i + 2]`` delimits the spans of text ``i``."""
    original_spans = np.zeros(spans.shape, np.int32)
    for i in np.flatnonzero(np.diff(offsets)):
        cols = slice(*offsets[i : i + 2])
        positions = get_casefold_offsets(texts[i], _COMPARED)[1:-1]
        original_spans[:, cols] = (
            positions.take(spans[0, cols], mode="clip"),
            positions.take(spans[1, cols] - 1, mode="clip") + 1,
        )
    return original_spans


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = 250_000,
) -> DataFrame:
    """Add a ``leaks`` column listing the ``benchmark`` items (``item_id``, ``text``) with a passage in the row's ``text``.

    Each entry has the ``item_id``, and the ``edits``, ``passage_chars``, ``start`` and exclusive ``end`` (zero-based
    code point offsets into the text) of the item's best-matching passage. Ties go to the longest passage, then the
    earliest match. Entries are sorted. A null or empty text, or an empty benchmark, produces an empty array. Texts and
    items may have any length. Items are deduplicated, and those without an id are reported with a null ``item_id``.
    All rows are preserved, including duplicates, and an existing ``leaks`` column is overwritten. Empty input produces
    empty output.

    Args:
        block_chars: Approximate size of the blocks in which the benchmark is indexed and broadcast. Each block takes
            about 50 MB by default and one pass over the documents. With a single block, documents are not shuffled.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    items = checkpoint_and_release_shuffles(
        benchmark.select(
            col("item_id").cast("long"), sanitize_text().alias("text")
        ).distinct()
    )
    n_blocks = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 1) / block_chars
    )

    def search_block(block_id: int) -> Column:
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_id
        ).collect()
        return _search_passages(
            sanitize_text(),
            spark.sparkContext.broadcast(PassageIndex(block_items, tolerance)),
        )

    if n_blocks == 1:
        return docs.withColumn("leaks", sort_array(array_distinct(search_block(0))))
    block_leaks = union_all(
        docs.select(*row_key_columns(), search_block(block_id).alias("leaks"))
        for block_id in range(n_blocks)
    )
    doc_leaks = (
        block_leaks.withColumn("leak", explode("leaks"))
        .groupBy(*ROW_KEY)
        .agg(collect_set("leak").alias("leaks"))
    )
    empty_leaks = array().cast(to_spark_type(pa.list_(_LEAK)))
    return join_on_row_key(
        docs, checkpoint_and_release_shuffles(doc_leaks), ["leaks"]
    ).withColumn("leaks", sort_array(coalesce("leaks", empty_leaks)))


def _search_passages(text: Column, index: Broadcast[PassageIndex]) -> Column:
    @arrow_batch_udf(pa.list_(_LEAK))
    def search(texts: pa.Array) -> pa.Array:
        return index.value.search(texts.to_pylist())

    return search(text)
