"""Poisson bootstrap of pooled CTR per experiment arm."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.operators.frames import repartition_across_cores, sum_by
from tidegauge.operators.histograms import build_histogram
from tidegauge.operators.joins import PeriodRegistry
from tidegauge.operators.kernels import compute_poisson_weighted_sums
from tidegauge.operators.significance import ARMS, arm_value_sql
from tidegauge.operators.units import ARM_KEY, EXPERIMENT_KEY


def poisson_bootstrap(
    units: DataFrame, experiments: PeriodRegistry, seed: int, replicates: int = 2_000
) -> DataFrame:
    """Compute both arms' pooled CTR and the difference per experiment and ``replicate``, using Poisson(1) unit weights.

    Replicate 0 is the observed sample, in which every weight is 1.

    The weights of m units with the same likes and views sum to a single Poisson(m) weight. Sampling that instead
    gives the same distribution at a cost that scales with distinct (likes, views) pairs rather than users. Each draw
    is seeded by its pair, so the result is independent of row order and partitioning.
    """
    arm_exprs = {
        f"{arm}_{name}": arm_value_sql(arm, name)
        for arm in ARMS
        for name in ("likes", "views")
    }
    value_cols = list(arm_exprs)

    def resample_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for experiment_id, pairs in batch.groupby("experiment_id"):
                sums = compute_poisson_weighted_sums(
                    pairs[value_cols].values,
                    pairs["count"].values,
                    pairs["seed"].values,
                    replicates,
                )
                replicate_ids = range(replicates + 1)
                yield pd.DataFrame(sums, columns=value_cols).assign(
                    experiment_id=experiment_id, replicate=replicate_ids
                )

    pair_frequencies = (
        experiments.pad(units)
        .groupBy(*ARM_KEY, "likes", "views")
        .count()
        .selectExpr(
            *EXPERIMENT_KEY,
            "count",
            f"xxhash64({seed:d}L, experiment_id, exp_group, likes, views) AS seed",
            *(f"coalesce({expr}, 0) AS {name}" for name, expr in arm_exprs.items()),
        )
    )
    schema = f"experiment_id long, replicate int, {', '.join(f'{name} long' for name in value_cols)}"
    partial_sums = repartition_across_cores(pair_frequencies, ["seed"]).mapInPandas(
        resample_batches, schema
    )
    return (
        sum_by(partial_sums, [*EXPERIMENT_KEY, "replicate"], value_cols)
        .selectExpr(
            *EXPERIMENT_KEY,
            "replicate",
            *(f"try_divide({arm}_likes, {arm}_views) AS {arm}_ctr" for arm in ARMS),
        )
        .withColumn("difference", F.expr("treatment_ctr - control_ctr"))
    )


def summarize_bootstrap(replicates: DataFrame) -> DataFrame:
    """Return the observed ``effect`` on pooled CTR, with the replicates' mean, 95% interval and share above zero."""
    return (
        replicates.withColumn(
            "resampled", F.expr("if(replicate > 0, difference, NULL)")
        )
        .groupBy(*EXPERIMENT_KEY)
        .agg(
            F.expr("max(if(replicate = 0, difference, NULL)) AS effect"),
            # Decimal addition is exact, so the mean does not depend on row order.
            F.expr("double(avg(CAST(resampled AS DECIMAL(32, 18)))) AS mean_effect"),
            F.expr("percentile(resampled, 0.025) AS ci_low"),
            F.expr("percentile(resampled, 0.975) AS ci_high"),
            F.expr("avg(int(resampled > 0)) AS share_positive"),
        )
    )


def bootstrap_histograms(
    replicates: DataFrame, experiments: PeriodRegistry, bins: int = 50
) -> DataFrame:
    """Build a histogram, including empty bins, for each ``series``: ``control``, ``treatment`` and ``difference``.

    The two arms share bin edges. Only the last bin includes its upper edge. Replicates in which an arm has no views are
    excluded from all three series. This reads ``replicates`` twice, so materialize it first.
    """
    values = replicates.where("replicate > 0 AND difference IS NOT NULL").selectExpr(
        *EXPERIMENT_KEY,
        """stack(3,
            'arms', 'control', control_ctr, 'arms', 'treatment', treatment_ctr, 'difference', 'difference', difference
        ) AS (axis, series, value)""",
    )
    axis_key = [*EXPERIMENT_KEY, "axis"]
    n_axes = 2 * experiments.size
    counts = build_histogram(
        values,
        "value",
        axis_key,
        ["series"],
        bins,
        n_axes,
        keep_empty=True,
        constant_bin=bins - 1,
    )
    return counts.drop("axis").withColumnRenamed("count", "replicates")
