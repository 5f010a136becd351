"""Tests for AggregateStore incremental loads, run compaction and recovery after interruption."""

import random
from collections import Counter

import pytest

from tests.support import create_df
from tidegauge.sources import ledger as ledger_module
from tidegauge.sources.ledger import AggregateStore, AggregateSpec
from tidegauge.sources.snapshots import SnapshotStore

VISITS = AggregateSpec.of_sums("visits", ["user_id"], ["visits"])


def create_visits_df(spark, user_ids):
    return create_df(
        spark, [(user_id, 1) for user_id in user_ids], "user_id long, visits long"
    )


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_add_returns_old_and_new_rows_for_affected_keys(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(ledger_module, "BROADCAST_KEYS", broadcast_keys)
    store = AggregateStore(spark, str(tmp_path))
    store.add(VISITS, create_visits_df(spark, [1, 1, 2, 3]))
    assert sorted(store.add(VISITS, create_visits_df(spark, [1, 4])).collect()) == [
        (1, 2, -1),
        (1, 3, 1),
        (4, 1, 1),
    ]
    assert store.add(VISITS, create_visits_df(spark, [])).isEmpty()


def test_uncommitted_changes_are_not_visible_to_new_readers(spark, tmp_path):
    store = AggregateStore(spark, str(tmp_path))
    store.add(VISITS, create_visits_df(spark, [1]))
    with pytest.raises(FileNotFoundError):
        AggregateStore(spark, str(tmp_path)).read(VISITS)
    store.commit({"load": 1}, [VISITS])
    store.add(VISITS, create_visits_df(spark, [1, 2]))
    reopened = AggregateStore(spark, str(tmp_path))
    assert (reopened.position, reopened.read(VISITS).collect()) == (
        {"load": 1},
        [(1, 1)],
    )


def test_compacts_small_runs_and_deletes_only_own_obsolete_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(SnapshotStore, "KEPT_VERSIONS", 1)
    rng = random.Random(1)
    previous_store = AggregateStore(spark, str(tmp_path))
    batches = [range(1000), *(rng.sample(range(1100), 3) for _ in range(12))]
    for user_ids in batches[:2]:
        previous_store.add(VISITS, create_visits_df(spark, user_ids))
    previous_store.commit(0, [VISITS])
    previous_runs = set((tmp_path / "runs").iterdir())
    store = AggregateStore(spark, str(tmp_path))
    for batch_id, user_ids in enumerate(batches[2:], 1):
        store.add(VISITS, create_visits_df(spark, user_ids))
        store.commit(batch_id, [VISITS])
    assert dict(store.read(VISITS).collect()) == Counter(
        user_id for user_ids in batches for user_id in user_ids
    )
    new_runs = set((tmp_path / "runs").iterdir()) ^ previous_runs
    assert len(new_runs) <= 4 and spark.read.parquet(*map(str, new_runs)).count() <= 36
