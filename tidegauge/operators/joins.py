"""Join large tables to small lookup tables on low-cardinality keys that would skew a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, explode, expr, lit, pmod, sequence

from tidegauge.operators.events import COUNTER_COLUMNS
from tidegauge.operators.filters import filter_periods
from tidegauge.operators.frames import sum_by
from tidegauge.periods import DateRange, merge_date_ranges

# Lookup rows have only a few numeric columns, so a table of this size takes tens of megabytes.
BROADCAST_ROWS = 500_000
_SALTS = 64
# Average number of concurrent periods above which pre-aggregation is worth the extra shuffle.
CROWDED_OVERLAP = 3
# Beyond this many ranges, evaluating the filter costs more than scanning the shortest gaps between them.
_FILTER_RANGES = 32


def broadcast_if_small(df: DataFrame, at_most: int | None) -> DataFrame:
    """Add a broadcast hint if the row count bound ``at_most`` is known and within the broadcast threshold."""
    return broadcast(df) if at_most is not None and at_most <= BROADCAST_ROWS else df


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], at_most: int | None
) -> DataFrame:
    """Inner join to a lookup table with up to ``at_most`` rows (None if unknown).

    Small lookups are broadcast. Otherwise the join is salted to spread each key across multiple tasks.
    """
    if at_most is not None and at_most <= BROADCAST_ROWS:
        return df.join(broadcast(lookup), list(on))
    salted = df.withColumn("_salt", pmod(F.hash(*df.columns), _SALTS))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), lit(_SALTS - 1))))
    return salted.join(replicated, [*on, "_salt"]).drop("_salt")


@dataclass(frozen=True)
class PeriodRegistry:
    """A table of date periods, such as experiments or campaigns, with its size statistics.

    Attributes:
        table: One row per period, spanning from the column named by ``start`` through ``end_date``.
        size: The number of rows.
        days: The total length of all periods, in days.
        ranges: Disjoint ranges that cover every day of every period.
    """

    table: DataFrame
    size: int
    days: int
    ranges: Sequence[DateRange]
    start: str = "start_date"

    @classmethod
    def measure(cls, table: DataFrame, start: str = "start_date") -> PeriodRegistry:
        """Build a registry from a single small aggregation that collects one row of statistics per start date."""
        period_days = expr(f"greatest(datediff(end_date, {start}) + 1, 0)")
        stats_by_start = (
            table.groupBy(start)
            .agg(F.max("end_date"), count("*"), F.sum(period_days))
            .collect()
        )
        ranges = merge_date_ranges(
            (DateRange(first, last) for first, last, _, days in stats_by_start if days),
            _FILTER_RANGES,
        )
        return cls(
            table,
            sum(size for *_, size, _ in stats_by_start),
            sum(days for *_, days in stats_by_start),
            ranges,
            start,
        )

    def narrow(self, events: DataFrame, time: str = "time") -> DataFrame:
        """Filter events to the registry's date ranges, with a predicate on ``time`` that is pushed down to the scan."""
        return filter_periods(events, self.ranges, time)

    def match(self, df: DataFrame) -> DataFrame:
        """Join each row to every period that contains its ``event_date``.

        Dates are binned into blocks and each period is exploded into the blocks it overlaps, turning the range join
        into an equi-join. Blocks are as long as the average period, so the exploded table has at most 3 * size rows.
        """
        block_days = self.days // max(self.size, 1) + 1

        def to_block_index(date_col: str) -> Column:
            return expr(f"floor(unix_date({date_col}) / {block_days})")

        period_blocks = self.table.where(f"{self.start} <= end_date").withColumn(
            "_block",
            explode(sequence(to_block_index(self.start), to_block_index("end_date"))),
        )
        joined = join_lookup(
            df.withColumn("_block", to_block_index("event_date")),
            period_blocks,
            ["_block"],
            3 * self.size,
        )
        return joined.where(f"event_date BETWEEN {self.start} AND end_date").drop(
            "_block"
        )

    def match_counters(self, events: DataFrame, by: Sequence[str]) -> DataFrame:
        """Apply ``match`` to counter rows when only their sums per period and ``by`` group are needed.

        When periods overlap heavily, pre-aggregating by day is cheaper than duplicating every row for each period.
        """
        if self.days > CROWDED_OVERLAP * sum(map(len, self.ranges)):
            events = sum_by(events, ["event_date", *by], COUNTER_COLUMNS)
        return self.match(events)

    def pad(self, df: DataFrame) -> DataFrame:
        """Append a null-filled row for each period so that aggregations include periods with no data."""
        return df.unionByName(self.table, allowMissingColumns=True)
