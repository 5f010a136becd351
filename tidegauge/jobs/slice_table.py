"""Storage for the slice table, shared by the nightly, backfill and streaming jobs."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidegauge.operators.frames import repartition_across_cores
from tidegauge.operators.slices import check_daily_balance, deduplicate_slices
from tidegauge.session import materialize
from tidegauge.sources import schemas
from tidegauge.sources.names import get_table_location, is_table_name
from tidegauge.sources.partitioned import DatePartitionedTable
from tidegauge.sources.snapshots import SnapshotStore

# Marker files live in the partition directory, so overwriting the partition clears them.
_COMPLETE_MARKER = "_COMPLETE"
_WITHDRAWN_MARKER = "_WITHDRAWN"


class SliceTotalsMismatchError(ValueError):
    """Raised when a date's totals differ across dimensions."""


class SliceTable(DatePartitionedTable):
    """The nine-column slice table, partitioned by date. Opening it completes any interrupted repair.

    The target is a path or a catalog table name such as ``reports.slices``. The catalog entry is synced on every
    load. Consumers should read through the catalog, because the directory still contains withdrawn partitions.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self._name = target if is_table_name(target) else None
        if self._name and spark.catalog.tableExists(target):
            schemas.check_schema(spark.table(target).schema, schemas.SLICES, target)
        super().__init__(
            spark,
            get_table_location(spark, target) if self._name else target,
            schemas.SLICES,
        )
        self._update_catalog()
        self._repairs = SnapshotStore(spark, (self.location / "_repairs").path)
        self._apply_pending_repair()

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in ``df``."""
        super().replace_partitions(df)
        self._update_catalog()

    def withdraw(self, days: Iterable[date]) -> None:
        """Soft-delete the given date partitions until they are reloaded. Their files are retained."""
        self.mark_days(days, _WITHDRAWN_MARKER)
        self._update_catalog()

    def read(self) -> DataFrame:
        """Read the table, excluding withdrawn partitions."""
        return (
            super()
            .read()
            .where(~col("event_date").isin(self.days_marked(_WITHDRAWN_MARKER)))
        )

    def stored_days(self) -> list[date]:
        """Return the sorted dates that have rows, excluding withdrawn partitions."""
        return sorted(set(super().stored_days()) - self.days_marked(_WITHDRAWN_MARKER))

    def replace_days(self, slices: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the given dates with ``slices`` after validating that totals match across dimensions.

        A date that no longer has slices is only marked as withdrawn. Its files are retained because its source
        logs have probably expired, which would make them the only copy.
        """
        slices = materialize(slices)
        balanced_by_date = dict(check_daily_balance(slices).collect())
        if unbalanced := sorted(
            str(day) for day, is_balanced in balanced_by_date.items() if not is_balanced
        ):
            raise SliceTotalsMismatchError(
                f"the dimensions' totals differ on {', '.join(unbalanced)}"
            )
        self.replace_partitions(repartition_across_cores(slices, ["event_date"]))
        self.withdraw(set(days).difference(balanced_by_date))

    def mark_complete(self, days: Iterable[date]) -> None:
        """Mark the given date partitions as fully written."""
        self.mark_days(days, _COMPLETE_MARKER)

    def complete_days(self) -> set[date]:
        """Return the dates whose latest write is marked complete, excluding withdrawn partitions."""
        return self.days_marked(_COMPLETE_MARKER) - self.days_marked(_WITHDRAWN_MARKER)

    def repair(self, except_days: Collection[date] = ()) -> None:
        """Rewrite partitions that contain duplicate keys, keeping the maximum row per key.

        These partitions may predate log retention, so the deduplicated rows are staged before any are overwritten.
        """
        deduplicated = deduplicate_slices(
            self.read().where(~col("event_date").isin(list(except_days)))
        )
        has_duplicates = F.max("copies").over(Window.partitionBy("event_date")) > 1
        self._repairs.replace(
            "days",
            deduplicated.withColumn("has_repeats", has_duplicates).where("has_repeats"),
        )
        self._apply_pending_repair()

    def _update_catalog(self) -> None:
        if self._name:
            self.register(self._name)

    def _apply_pending_repair(self) -> None:
        for version in self._repairs.versions()[-1:]:
            applied_marker = self.location / "_repairs" / "_applied" / version
            if not applied_marker.exists():
                self.replace_partitions(
                    repartition_across_cores(self._repairs.read("days"), ["event_date"])
                )
                applied_marker.touch()
