"""Bottom-k sketches of word shingles (Broder, 1997; Beyer et al., 2007), using built-in Spark functions.

A sketch is the sorted array of the ``k`` smallest distinct shingle hashes of a text. The sketch of a union is the
bottom ``k`` of the input sketches, so document sketches can be merged per site or source without rereading the texts.
A sketch with fewer than ``k`` entries contains its entire set, and estimates from such sketches are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_max,
    array_size,
    array_union,
    asc_nulls_last,
    col,
    collect_list,
    conv,
    explode_outer,
    greatest,
    least,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tidegauge.llm.columns import let, temp_column_name, split_on_whitespace
from tidegauge.operators.frames import get_parallelism

_MAX_HASH = 2**63 - 1
# The largest rank limit that Spark pushes below the shuffle. Above it, a salted top-k pass trims each group first.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


@dataclass(frozen=True)
class BottomKSketcher:
    """Column functions that build, merge and compare sketches.

    They operate row by row on texts of any length, so duplicate rows, extra columns and empty DataFrames need no
    special handling. A null or blank text produces an empty sketch, and a null sketch produces null.

    Attributes:
        k: Entries per sketch. The standard error of a Jaccard estimate is at most ``0.5 / sqrt(k)``.
        shingle_words: Words per shingle. A shorter text produces a single shingle of all its words.
        part_shingles: Shingles per chunk. Long texts are sketched in chunks, which are then merged.
    """

    k: int = 128
    shingle_words: int = 5
    part_shingles: int = 4096

    def __post_init__(self) -> None:
        if self.k < 2 or min(self.shingle_words, self.part_shingles) < 1:
            raise ValueError("k must be at least 2, and the sizes at least 1")

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of a full text. Words are split on ASCII whitespace and are not normalized."""

        def sketch_words(words: Column) -> Column:
            n_shingles = greatest(size(words) - self.shingle_words + 1, lit(1))

            def merge_chunk(acc: Column, chunk_start: Column) -> Column:
                starts = sequence(
                    chunk_start, least(chunk_start + self.part_shingles - 1, n_shingles)
                )
                hashes = transform(
                    starts,
                    lambda start: xxhash64(F.slice(words, start, self.shingle_words)),
                )
                return self.merge(acc, hashes)

            empty = array().cast("array<long>")
            chunk_starts = sequence(lit(1), n_shingles, lit(self.part_shingles))
            return when(
                size(words) > 0, aggregate(chunk_starts, empty, merge_chunk)
            ).otherwise(empty)

        return let(
            transform(split_on_whitespace(text), lambda word: xxhash64(word)),
            sketch_words,
        )

    def merge(self, left: Column | str, right: Column | str) -> Column:
        """Merge two sketches into the sketch of their union."""
        return F.slice(sort_array(array_union(left, right)), 1, self.k)

    def merge_by(
        self, df: DataFrame, by: Sequence[str], sketch_col: str = "sketch"
    ) -> DataFrame:
        """Merge the sketches in each group. Null keys form their own group, and null sketches are ignored.

        Each task emits only its ``k`` smallest hashes per group, so heavily skewed groups are safe.
        """
        spark = df.sparkSession
        rank_col = temp_column_name()

        def select_bottom_k(hashes: DataFrame, *keys: Column | str) -> DataFrame:
            window = Window.partitionBy(*keys).orderBy(asc_nulls_last(sketch_col))
            return hashes.withColumn(rank_col, row_number().over(window)).where(
                col(rank_col) <= self.k
            )

        hashes = df.select(*by, explode_outer(sketch_col).alias(sketch_col)).distinct()
        if self.k > int(spark.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
            hashes = select_bottom_k(
                hashes, *by, pmod(sketch_col, get_parallelism(spark))
            )
        return (
            select_bottom_k(hashes, *by)
            .groupBy(*by)
            .agg(sort_array(collect_list(sketch_col)).alias(sketch_col))
        )

    def distinct_count(self, sketch: Column | str) -> Column:
        """Estimate the number of distinct shingles, with a relative standard error of ``1 / sqrt(k - 2)``."""

        def estimate(hashes: Column) -> Column:
            fraction_covered = array_max(hashes) / 2.0**64 + 0.5
            return when(array_size(hashes) < self.k, array_size(hashes)).otherwise(
                (self.k - 1) / fraction_covered
            )

        return let(sketch, estimate)

    def resemblance(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two sets. Returns 1 if both are empty."""
        return self._compare(left, right, array_union)

    def containment(self, query: Column | str, reference: Column | str) -> Column:
        """Estimate the fraction of ``query`` contained in ``reference``. Returns 1 if ``query`` is empty.

        Returns null if ``reference`` is so much larger that all hashes in its sketch are below those of ``query``.
        """
        return self._compare(query, reference, lambda left, _: left)

    def _compare(
        self,
        left: Column | str,
        right: Column | str,
        base_fn: Callable[[Column, Column], Column],
    ) -> Column:
        """Compute the fraction of ``base_fn(left, right)`` in both sets, over the hash range both sketches cover."""

        def compute_overlap(pair: Column) -> Column:
            cutoffs = (
                when(size(hashes) >= self.k, array_max(hashes))
                for hashes in (pair[0], pair[1])
            )
            base = base_fn(pair[0], pair[1])
            sample = let(
                least(*cutoffs, lit(_MAX_HASH)),
                lambda cutoff: F.filter(base, lambda x: x <= cutoff),
            )
            n_shared = array_size(array_intersect(pair[0], pair[1]))
            return when(array_size(base) == n_shared, 1.0).otherwise(
                try_divide(n_shared, array_size(sample))
            )

        return let(array(left, right), compute_overlap)


def sketch_to_text(sketch: Column | str) -> Column:
    """Serialize a sketch to a string with 16 hexadecimal digits per entry."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")


def sketch_from_text(text: Column | str) -> Column:
    """Deserialize a sketch produced by ``sketch_to_text``."""
    entries = regexp_extract_all(text, lit(".{16}"), 0)
    return transform(entries, lambda digits: conv(digits, 16, -10).cast("long"))
