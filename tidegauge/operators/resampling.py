"""Fixed-size sampling with replacement, and A/A test simulation on those samples.

Each draw is a hash of the seed and its sample, replicate and draw indices, so task retries are deterministic.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    when,
)

from tidegauge.functions.hashing import uniform_index
from tidegauge.operators.joins import broadcast_if_small
from tidegauge.operators.series import fill_gaps
from tidegauge.operators.significance import ARMS, moment_aggs, welch_from_moments

_SHARD_KEY = ("exp_group", "shard")
_SHARDS_PER_ARM = 256


@dataclass(frozen=True)
class SamplingPool:
    """One experiment's units with a non-null CTR, indexed by position for random sampling.

    Attributes:
        units: ``position``, ``exp_group``, ``user_id`` and ``ctr``. Positions are contiguous and zero-based.
        arms: The position range of each non-empty arm.
    """

    units: DataFrame
    arms: Mapping[int, range]

    @classmethod
    def of(cls, units: DataFrame) -> SamplingPool:
        """Build a pool from row numbers within hash shards plus shard offsets, so no task holds an entire arm.

        Eagerly collects a fixed number of shard sizes per arm. Sampling rereads ``units``, so materialize it first.
        """
        eligible = units.where("ctr IS NOT NULL").withColumn(
            "shard", uniform_index(_SHARDS_PER_ARM, "user_id")
        )
        shard_sizes: dict[int, list[int]] = defaultdict(lambda: [0] * _SHARDS_PER_ARM)
        for group, shard, size in eligible.groupBy(*_SHARD_KEY).count().collect():
            shard_sizes[group][shard] = size

        arm_ranges = {}
        arm_start = 0
        offset = lit(None).cast("long")
        for group, sizes in sorted(shard_sizes.items()):
            shard_starts = ", ".join(
                f"{start}L" for start in accumulate(sizes, initial=arm_start)
            )
            offset = when(
                col("exp_group") == group, expr(f"array({shard_starts})[int(shard)]")
            ).otherwise(offset)
            arm_ranges[group] = range(arm_start, arm_start + sum(sizes))
            arm_start += sum(sizes)
        position = (
            offset
            + row_number().over(Window.partitionBy(*_SHARD_KEY).orderBy("user_id"))
            - 1
        )
        return cls(
            eligible.select(position.alias("position"), "exp_group", "user_id", "ctr"),
            arm_ranges,
        )

    def draw(
        self, groups: Sequence[int], seed: int, replicates: int, size: int = 500
    ) -> DataFrame:
        """Sample units uniformly with replacement, returning one row per ``sample``, ``replicate`` and ``draw``.

        Sample i is drawn from arm ``groups[i]``. Samples are independent, and an empty arm produces no rows.
        """
        arm_ranges = [self.arms.get(group, range(0)) for group in groups]
        samples_sql = ", ".join(
            f"struct({i}, {positions.start}L, {len(positions)}L)"
            for i, positions in enumerate(arm_ranges)
        )
        offset = uniform_index(
            col("choices"), lit(seed).cast("long"), "sample", "replicate", "draw"
        )
        draws = (
            self.units.sparkSession.range(1, replicates + 1)
            .selectExpr(
                "id AS replicate",
                f"inline(array({samples_sql})) AS (sample, start, choices)",
            )
            .where("choices > 0")
            .withColumn("draw", explode(sequence(lit(1), lit(size))))
            .select(
                "sample", "replicate", "draw", (col("start") + offset).alias("position")
            )
        )
        pool_size = sum(map(len, self.arms.values()))
        return draws.join(broadcast_if_small(self.units, pool_size), "position").drop(
            "position"
        )


def simulate_aa_pvalues(
    pool: SamplingPool,
    pairs: Sequence[tuple[int, int]],
    seed: int,
    replicates: int = 10_000,
    size: int = 500,
) -> DataFrame:
    """Resample both arms of each pair and run Welch's t-test, once per ``replicate``.

    An arm can be paired with itself. A pair with an empty arm produces no rows.
    """
    draws = pool.draw(
        [group for pair in pairs for group in pair], seed, replicates, size
    )
    sample_moments = draws.groupBy("replicate", "sample").agg(*moment_aggs("ctr"))
    arm_aggs = (
        expr(f"max(if(sample % 2 = {i}, {moment}, NULL)) AS {moment}_{arm}")
        for i, arm in enumerate(ARMS)
        for moment in ("n", "mean", "var")
    )
    group_columns = {
        f"{arm}_group": lit([pair[i] for pair in pairs])[col("pair")]
        for i, arm in enumerate(ARMS)
    }
    return welch_from_moments(
        sample_moments.groupBy("replicate", expr("int(sample DIV 2) AS pair"))
        .agg(*arm_aggs)
        .where("n_control > 0 AND n_treatment > 0")
        .withColumns({"replicate": col("replicate").cast("int"), **group_columns})
        .drop("pair")
    )


def compute_false_positive_rate(pvalues: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Compute ``significant_pct``, the percentage of tests with p <= ``alpha``, for each pair of arms.

    A properly randomized split gives about ``100 * alpha``, provided that the arms are much larger than the samples.
    """
    significant_pct = 100 * count_if(col("p_value") <= alpha) / count("*")
    return pvalues.groupBy("control_group", "treatment_group").agg(
        significant_pct.alias("significant_pct")
    )


def pvalue_histogram(pvalues: DataFrame, bins: int = 20) -> DataFrame:
    """Count ``replicates`` per equal-width p-value ``bin`` for each pair of arms. Null p-values are treated as 1."""
    pair_key = ["control_group", "treatment_group"]
    bin_index = expr(
        f"int(least(floor({bins:d} * coalesce(p_value, 1)), {bins - 1:d})) AS bin"
    )
    counts = pvalues.groupBy(*pair_key, bin_index).agg(count("*").alias("replicates"))
    return fill_gaps(counts, pair_key, "bin", "replicates", 0, bins - 1)
