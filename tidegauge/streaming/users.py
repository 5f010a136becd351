"""Streaming aggregates derived from per-user state.

An ``AggregateStore`` persists one row per user across micro-batches. Each batch is aggregated map-side and looks up
only its own users. Their old contributions are retracted from the results and their new ones are added, so a late event
can move a user between groups, and users outside the batch are never reaggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tidegauge.functions.ratios import ctr
from tidegauge.jobs.increments import USERS
from tidegauge.operators.cohorts import COHORT_KEY, aggregate_user_sources, with_cohort
from tidegauge.operators.events import to_feed_events
from tidegauge.operators.experiments import TEST_COLUMNS
from tidegauge.operators.frames import sum_by, union_all
from tidegauge.operators.joins import PeriodRegistry
from tidegauge.operators.significance import weighted_welch_ttest
from tidegauge.operators.units import ARM_KEY, EXPERIMENT_KEY, IN_EITHER_ARM, UNIT_KEY
from tidegauge.session import materialize
from tidegauge.sources import schemas
from tidegauge.sources.ledger import AggregateStore, AggregateSpec, to_signed_deltas
from tidegauge.sources.readers import Source, scan, scan_stream
from tidegauge.sources.snapshots import SnapshotStore
from tidegauge.streaming.runner import start_aggregate_stream

_COHORTS = AggregateSpec.of_sums("cohorts", COHORT_KEY, ["new_users"])

_UNITS = AggregateSpec.of_sums("units", UNIT_KEY, ["likes", "views"])
# A (likes, views) histogram has far fewer rows than there are units, and its integer counts stay exact across batches.
_COUNT_PAIRS = AggregateSpec.of_sums(
    "count_pairs", [*ARM_KEY, "likes", "views"], ["units"]
)
# Daily feed row counts: the total under a null experiment_id, and the rows processed for each experiment under its ID.
_ROWS_SEEN = AggregateSpec.of_sums(
    "rows_seen", ["event_date", *EXPERIMENT_KEY], ["feed_rows"]
)


def follow_new_users(
    spark: SparkSession,
    feed: Source,
    target: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the ``new_users`` table: first-seen users per day and acquisition source."""
    table = SnapshotStore(spark, target)

    def merge_batch(store: AggregateStore, batch_df: DataFrame) -> None:
        store.add(
            _COHORTS,
            with_cohort(
                to_signed_deltas(
                    store.add(USERS, aggregate_user_sources(batch_df)),
                    count="new_users",
                )
            ),
        )

    def refresh_target(store: AggregateStore) -> None:
        table.replace("new_users", store.read(_COHORTS).where("new_users > 0"))

    events = scan_stream(spark, feed, schemas.FEED).select("user_id", "time", "source")
    return start_aggregate_stream(
        events, [USERS, _COHORTS], merge_batch, refresh_target, progress, every
    )


def follow_experiments(
    spark: SparkSession,
    feed: Source,
    experiments: Source,
    target: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the ``tests`` table: arm sizes and Welch's t-test on user CTR per experiment with units.

    Experiments are loaded at startup, so a new one only counts rows processed after the next start. ``missed_rows``
    is the number of feed rows in its date range processed before then; the test is complete only when this is 0.
    """
    table = SnapshotStore(spark, target)
    registry = PeriodRegistry.measure(scan(spark, experiments, schemas.EXPERIMENTS))

    def merge_batch(store: AggregateStore, batch_df: DataFrame) -> None:
        user_days = materialize(
            sum_by(
                batch_df,
                ["event_date", "exp_group", "user_id"],
                ["likes", "views", "feed_rows"],
            )
        )
        unit_changes = store.add(_UNITS, registry.match(user_days).where(IN_EITHER_ARM))
        store.add(_COUNT_PAIRS, to_signed_deltas(unit_changes, count="units"))
        daily_counts = sum_by(user_days, ["event_date"], ["feed_rows"])
        store.add(_ROWS_SEEN, union_all([daily_counts, registry.match(daily_counts)]))

    def refresh_target(store: AggregateStore) -> None:
        histogram = store.read(_COUNT_PAIRS).where("units > 0").withColumn("ctr", ctr())
        test_results = weighted_welch_ttest(
            histogram, "ctr", "units", EXPERIMENT_KEY
        ).select(*EXPERIMENT_KEY, *TEST_COLUMNS)
        table.replace(
            "tests",
            test_results.join(
                _count_missed_rows(store.read(_ROWS_SEEN), registry),
                list(EXPERIMENT_KEY),
                "left",
            ),
        )

    events = to_feed_events(scan_stream(spark, feed, schemas.FEED))
    projected_events = events.select(
        "event_date", "exp_group", "user_id", "likes", "views", "feed_rows"
    )
    return start_aggregate_stream(
        projected_events,
        [_UNITS, _COUNT_PAIRS, _ROWS_SEEN],
        merge_batch,
        refresh_target,
        progress,
        every,
    )


def _count_missed_rows(row_counts: DataFrame, registry: PeriodRegistry) -> DataFrame:
    expected_counts = registry.match(
        row_counts.where("experiment_id IS NULL").drop(*EXPERIMENT_KEY)
    )
    negated_processed_counts = row_counts.where("experiment_id IS NOT NULL").withColumn(
        "feed_rows", -col("feed_rows")
    )
    return sum_by(
        union_all([expected_counts, negated_processed_counts]),
        EXPERIMENT_KEY,
        ["feed_rows"],
    ).withColumnRenamed("feed_rows", "missed_rows")
