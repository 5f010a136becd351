"""Detection of multi-day anomalies and gradual drift, which a short lookback window absorbs into its baseline.

Each 15-minute bucket is compared with the same time of day in a lagged baseline of recent anomaly-free days. The lag
makes gradual drift appear as a large step. Excluding anomalous days keeps a long incident out of the baseline.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tidegauge.functions.clock import bucket_number
from tidegauge.operators.frames import repartition_across_cores
from tidegauge.operators.kernels import compute_baseline_bands
from tidegauge.periods import SECONDS_PER_DAY

_BAND_COLUMNS = ("low", "up", "day_mean", "day_low", "day_up")


@dataclass(frozen=True)
class BaselineConfig:
    """Settings for baseline selection and alert thresholds.

    Attributes:
        lag_days: Number of days from the end of the baseline to the day being evaluated.
        days: Maximum number of baseline days. The most recent anomaly-free days are used.
        min_days: Minimum baseline days needed to evaluate a point. An unevaluated day counts as anomaly-free.
        memory_days: Maximum lookback. Older days expire, so a permanent change eventually becomes the baseline.
        width: Number of interquartile ranges that a band extends beyond the baseline's quartiles.
    """

    lag_days: int = 5
    days: int = 21
    min_days: int = 7
    memory_days: int = 56
    width: float = 3


def detect_sustained_anomalies(
    series: DataFrame,
    by: Sequence[str] = ("metric",),
    minutes: int = 15,
    baseline: BaselineConfig = BaselineConfig(),
) -> DataFrame:
    """Run two checks on each point (``ts``, ``value``) with no lookahead. ``is_alert`` is 1 if either fails.

    The value must lie between ``low`` and ``up``, which catches sudden anomalies immediately. ``day_mean``, the
    trailing 24-hour mean, must lie between ``day_low`` and ``day_up``. Averaging reduces noise, exposing drift that
    individual points do not show. Each series runs in a single task, and its size is bounded by its time range.
    """
    buckets_per_day = SECONDS_PER_DAY // (60 * minutes)
    baseline_kwargs = asdict(baseline)

    def add_baseline_bands(pdf: pd.DataFrame) -> pd.DataFrame:
        bands = compute_baseline_bands(
            pdf["bucket"].values,
            pdf["value"].values,
            buckets_per_day,
            **baseline_kwargs,
        )
        return pdf.assign(**dict(zip(_BAND_COLUMNS, bands)))

    points = series.select(
        *by,
        bucket_number("ts", 60 * minutes).alias("bucket"),
        col("value").cast("double"),
    )
    schema = points.withColumns(
        dict.fromkeys(_BAND_COLUMNS, lit(None).cast("double"))
    ).schema
    alert_sql = "value < low - 1e-9 OR value > up + 1e-9 OR day_mean < day_low - 1e-9 OR day_mean > day_up + 1e-9"
    points_with_bands = (
        repartition_across_cores(points, by)
        .groupBy(*by)
        .applyInPandas(add_baseline_bands, schema)
    )
    return points_with_bands.selectExpr(
        *by,
        f"timestamp_seconds(bucket * {60 * minutes}) AS ts",
        "value",
        *_BAND_COLUMNS,
        f"if({alert_sql}, 1, 0) AS is_alert",
    )
