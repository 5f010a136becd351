"""Tests for shuffle cleanup after checkpointing."""

from tidegauge.llm.runtime import checkpoint_and_release_shuffles


def test_no_jobs_are_active_when_shuffles_are_released(spark):
    slow_df = (
        spark.range(1)
        .repartition(2)
        .where("reflect('java.lang.Thread', 'sleep', 2500L) = 'null'")
    )
    empty_df = spark.range(1).where(
        "reflect('java.lang.Thread', 'sleep', 500L) != 'null'"
    )
    original_conf = spark.conf.getAll
    checkpointed_df = checkpoint_and_release_shuffles(
        slow_df.join(empty_df.hint("merge"), "id")
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    assert spark.sparkContext.statusTracker().getActiveJobsIds() == []
    assert checkpointed_df.isEmpty() and spark.conf.getAll == original_conf
