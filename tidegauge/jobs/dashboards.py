"""Incremental refresh of the feed, live and feed-and-messenger dashboards."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from tidegauge.functions.clock import event_date
from tidegauge.operators import dashboards
from tidegauge.operators.filters import filter_days
from tidegauge.operators.segments import SEGMENT_KEY
from tidegauge.periods import ONE_DAY, DateRange, as_utc, epoch_micros
from tidegauge.session import materialize
from tidegauge.sources.ledger import AggregateStore, AggregateSpec, to_signed_deltas
from tidegauge.sources.readers import Source, scan_logs

_FILTER_USERS = AggregateSpec(
    "filter_users", ["user_id", *SEGMENT_KEY], lambda df: df.distinct()
)
_AUDIENCES = AggregateSpec.of_sums("audiences", SEGMENT_KEY, ["users"])


def _summarize_arrivals(
    log: DataFrame, since: int | None, now: datetime
) -> tuple[set[date], int | None]:
    """Return the event dates of rows loaded in ``[since, now]`` and the new watermark in epoch microseconds."""
    new_rows = log.where(col("loaded_at") <= as_utc(now))
    if since is not None:
        new_rows = new_rows.where(f"loaded_at >= timestamp_micros({since:d})")
    last_arrival_by_date = dict(
        new_rows.groupBy(event_date()).agg(unix_micros(F.max("loaded_at"))).collect()
    )
    return set(last_arrival_by_date), max(last_arrival_by_date.values(), default=since)


def refresh_dashboards(
    spark: SparkSession, feed: Source, messages: Source, now: datetime, output: str
) -> DataFrame:
    """Publish all dashboard tables as of ``now`` and return their values in long format.

    The tables are replaced in one atomic commit. A refresh recomputes yesterday, the dates since the last refresh
    and dates with late-arriving rows, leaving other dates unchanged. All-time users are maintained in an aggregate
    store. The first refresh, or one with an earlier ``now`` than the previous refresh, scans the full logs.
    """
    logs = scan_logs(spark, feed, messages)
    store = AggregateStore(spark, output)
    today = as_utc(now).date()
    if store.position and store.position["moment"] > epoch_micros(now):
        store.start_over()
    checkpoint = store.position or {"day": str(today), "arrivals": [None] * len(logs)}
    changed_days, watermarks = zip(
        *(
            _summarize_arrivals(log, since, now)
            for log, since in zip(logs, checkpoint["arrivals"])
        )
    )
    refresh_days = set(
        DateRange(min(date.fromisoformat(checkpoint["day"]), today - ONE_DAY), today)
    ).union(*changed_days)

    base = materialize(
        dashboards.build_dashboard_base(
            *(filter_days(log, refresh_days) for log in logs), now
        )
    )
    panels = dashboards.build_daily_panels(base)
    if store.position:
        for name, recomputed in panels.items():
            unchanged = store.versions.read(name).where(
                ~col("event_date").isin(refresh_days)
            )
            panels[name] = recomputed.unionByName(unchanged.drop("as_of"))
    store.add(
        _AUDIENCES,
        to_signed_deltas(
            store.add(_FILTER_USERS, dashboards.get_users_by_filter(base)),
            count="users",
        ),
    )
    panels["feed_daily"] = materialize(panels["feed_daily"])
    panels["feed_totals"] = dashboards.build_headline_panel(
        panels["feed_daily"], store.read(_AUDIENCES), now
    )
    panels["live_quarter_hours"] = dashboards.build_live_panel(base, now)

    tables = {
        name: df.withColumn("as_of", lit(as_utc(now))) for name, df in panels.items()
    }
    new_checkpoint = {
        "moment": epoch_micros(now),
        "day": str(today),
        "arrivals": watermarks,
    }
    return dashboards.unpivot_panels(
        store.commit(new_checkpoint, [_FILTER_USERS, _AUDIENCES], tables)
    )
