"""Incremental aggregates that ingest new batches without shuffling or rewriting existing data."""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, collect_set, lit

from tidegauge.operators.frames import sum_by
from tidegauge.sources.folders import Location
from tidegauge.sources.snapshots import SnapshotStore

# Keys are a few numeric columns wide, so this many take about 100 MB. Larger batches use a shuffle join.
BROADCAST_KEYS = 2_000_000
_RUNS_PER_MERGE = 4


@dataclass(frozen=True)
class AggregateSpec:
    """Defines an aggregate with one row per key and an associative, commutative merge function.

    Attributes:
        name: The aggregate's name within an ``AggregateStore``.
        key: The columns that identify a row. Put ``event_date`` first if it is part of the key.
        merge: Reduces rows to one per key. Its output must be valid input for another merge.
    """

    name: str
    key: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]

    @classmethod
    def of_sums(
        cls, name: str, key: Sequence[str], measures: Sequence[str]
    ) -> AggregateSpec:
        """Create a spec that sums ``measures`` by ``key``."""
        return cls(name, key, partial(sum_by, by=key, measures=measures))


@dataclass
class _AggregateState:
    """Storage metadata for one aggregate. ``runs`` maps each run directory to its row count, oldest first."""

    schema: str
    runs: dict[str, int] = field(default_factory=dict)
    provisional: list[str] = field(default_factory=list)
    last_days: list[str] = field(default_factory=list)


class AggregateStore:
    """Stores aggregates in a directory and commits them together with their source offset, ``position``.

    Each batch is written as a run: a sorted Parquet table containing only that batch's keys. Runs are compacted once
    the newer ones together reach the size of an older one, so run count and write amplification grow logarithmically
    with the number of batches. Changes are not visible to later jobs until ``commit``. As with ``SnapshotStore``,
    a long-running job deletes only the obsolete runs that it wrote itself.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Location(spark, path) / "runs"
        self.versions = SnapshotStore(spark, path)
        metadata = self.versions.notes()
        self.position = metadata.get("position")
        self._holdings = {
            name: _AggregateState(**state)
            for name, state in metadata.get("holdings", {}).items()
        }
        self._own_runs: set[str] = set()
        self._recently_listed: deque[set[str]] = deque(
            maxlen=SnapshotStore.KEPT_VERSIONS
        )

    def read(self, spec: AggregateSpec) -> DataFrame:
        """Return the current merged row for each key."""
        if spec.name not in self._holdings:
            raise FileNotFoundError(
                f"nothing has been added to {spec.name} in {self._folder.path}"
            )
        state = self._holdings[spec.name]
        return spec.merge(self._scan(state, [*state.runs, *state.provisional]))

    def last_days(self, spec: AggregateSpec) -> list[date]:
        """Return the dates affected by the latest ``add``, if ``event_date`` is part of the key."""
        return sorted(map(date.fromisoformat, self._holdings[spec.name].last_days))

    def add(self, spec: AggregateSpec, df: DataFrame) -> DataFrame:
        """Write a batch and return a changelog for its keys: previous rows with ``sign`` -1 and updated rows with 1.

        Any sum over the aggregate changes by the signed sum over the changelog. Keys with a null are not looked up.
        """
        state, run_id = self._write(spec, df)
        batch_df = self._scan(state, [run_id])
        stored_df = self._scan(state, list(state.runs))
        dates = collect_set("event_date") if "event_date" in spec.key else array()
        id_cols = [
            name
            for name, dtype in batch_df.dtypes
            if name in spec.key and dtype == "bigint"
        ]
        min_max_exprs = (array(F.min(name), F.max(name)) for name in id_cols)
        row_count, dates, *id_ranges = batch_df.agg(
            F.count("*"), dates, *min_max_exprs
        ).first()
        is_first_batch = not state.runs
        state.last_days = list(map(str, dates))
        if row_count:
            state.runs[run_id] = row_count
        if is_first_batch or not row_count:
            return batch_df.withColumn("sign", lit(1))

        # These filters are pushed down to the scan, which skips most of the data in the sorted runs.
        stored_df = (
            stored_df.where(col("event_date").isin(dates)) if dates else stored_df
        )
        for name, id_range in zip(id_cols, id_ranges):
            stored_df = stored_df.where(col(name).between(*id_range))
        keys_df = batch_df.select(*spec.key)
        old_df = spec.merge(
            stored_df.join(
                broadcast(keys_df) if row_count <= BROADCAST_KEYS else keys_df,
                list(spec.key),
                "semi",
            )
        )
        new_df = spec.merge(old_df.unionByName(batch_df))
        return old_df.withColumn("sign", lit(-1)).unionByName(
            new_df.withColumn("sign", lit(1))
        )

    def set_provisional(self, spec: AggregateSpec, df: DataFrame) -> None:
        """Set the provisional rows that ``read`` includes, replacing any previous provisional rows."""
        state, run_id = self._write(spec, df)
        state.provisional = [run_id]

    def start_over(self) -> None:
        """Reset the source position and all aggregate state."""
        self.position, self._holdings = None, {}

    def commit(
        self,
        position: object,
        specs: Sequence[AggregateSpec],
        tables: Mapping[str, DataFrame] | None = None,
    ) -> dict[str, DataFrame]:
        """Atomically publish the aggregates, a JSON-serializable position and any full tables. Return the tables."""
        for spec in specs:
            self._compact(spec)
        states = {name: asdict(state) for name, state in self._holdings.items()}
        published_tables = self.versions.publish(
            tables or {}, notes={"position": position, "holdings": states}
        )
        self.position = position
        referenced_runs = {
            run_id
            for state in self._holdings.values()
            for run_id in (*state.runs, *state.provisional)
        }
        self._recently_listed.append(referenced_runs)
        for run_id in self._own_runs.difference(*self._recently_listed):
            (self._folder / run_id).remove()
            self._own_runs.remove(run_id)
        return published_tables

    def _compact(self, spec: AggregateSpec) -> None:
        state = self._holdings[spec.name]
        run_ids = list(state.runs)
        sizes = list(state.runs.values())
        candidate_starts = (
            i
            for i in range(len(run_ids) - _RUNS_PER_MERGE + 1)
            if sizes[i] <= sum(sizes[i + 1 :])
        )
        if (start := next(candidate_starts, None)) is not None:
            _, merged_run_id = self._write(spec, self._scan(state, run_ids[start:]))
            state.runs = {
                **dict(zip(run_ids[:start], sizes)),
                merged_run_id: self._scan(state, [merged_run_id]).count(),
            }

    def _write(self, spec: AggregateSpec, df: DataFrame) -> tuple[_AggregateState, str]:
        merged_df = spec.merge(df)
        run_id = f"{spec.name}-{uuid.uuid4().hex}"
        merged_df.sortWithinPartitions(*spec.key).write.parquet(
            (self._folder / run_id).path
        )
        self._own_runs.add(run_id)
        return (
            self._holdings.setdefault(
                spec.name, _AggregateState(merged_df.schema.toDDL())
            ),
            run_id,
        )

    def _scan(self, state: _AggregateState, run_ids: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(state.schema).parquet(
            *((self._folder / run_id).path for run_id in run_ids)
        )


def to_signed_deltas(
    changes_df: DataFrame, measures: Sequence[str] = (), count: str | None = None
) -> DataFrame:
    """Convert a changelog from ``AggregateStore.add`` into additive deltas.

    Multiplies each measure by ``sign``. If ``count`` is given, also adds the sign as a column of that name.
    """
    deltas_df = changes_df.withColumns(
        {name: col(name) * col("sign") for name in measures}
    )
    return deltas_df.withColumn(count, col("sign").cast("long")) if count else deltas_df
