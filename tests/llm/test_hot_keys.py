"""Data skew tests: shuffle reads stay balanced when one key has most of the rows and broadcast joins are disabled."""

import pytest

from tests.llm.corpus import create_documents_df, generate_words, text
from tests.support import collect_records, task_metrics
from tidegauge.llm.fingerprints import BottomKSketcher
from tidegauge.llm.near_duplicates import find_near_duplicate_groups
from tidegauge.llm.substrings import remove_repeated_spans

NUM_TASKS = 16
# These settings make Spark plan a few thousand rows as it would plan billions.
LARGE_TABLE_CONF = {
    "spark.sql.shuffle.partitions": str(NUM_TASKS),
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    original_conf = {name: spark.conf.get(name) for name in LARGE_TABLE_CONF}
    for name, value in LARGE_TABLE_CONF.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def max_task_read_share(stages, min_rows):
    """Return the largest single-task share of a stage's shuffle reads, among stages that read at least ``min_rows``."""
    reads_by_stage = (
        [task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks]
        for tasks in stages.values()
    )
    return max(
        max(row_counts) / sum(row_counts)
        for row_counts in reads_by_stage
        if sum(row_counts) >= min_rows
    )


def test_large_group_of_exact_and_near_duplicates_avoids_skew(spark, tmp_path):
    original = generate_words("original", 100)
    texts = [text(original, generate_words(seed, 2)) for seed in range(4000)] + [
        text(original)
    ] * 4000
    docs_df = create_documents_df(spark, enumerate(texts), NUM_TASKS)
    with task_metrics(spark, tmp_path / "log") as stages:
        rows = collect_records(find_near_duplicate_groups(docs_df))
    assert [row["component_id"] for row in rows] == [0] * len(texts)
    assert max_task_read_share(stages, min_rows=4000) < 0.25


def test_passage_repeated_in_every_document_avoids_skew(spark, tmp_path):
    passage = generate_words("passage", 60)
    docs_df = create_documents_df(
        spark,
        [(doc_id, text(generate_words(doc_id, 20), passage)) for doc_id in range(4000)],
        NUM_TASKS,
    )
    with task_metrics(spark, tmp_path / "log") as stages:
        rows = collect_records(remove_repeated_spans(docs_df), "doc_id")
    assert [row["n_removed"] for row in rows] == [0] + [60] * 3999
    assert max_task_read_share(stages, min_rows=3000) < 0.25


@pytest.mark.parametrize("k", [128, 2048])
def test_hot_key_sketches_are_truncated_before_final_merge(spark, tmp_path, k):
    sketcher = BottomKSketcher(k, shingle_words=1)
    texts = [text(generate_words(seed, 100)) for seed in range(1000)]
    docs_df = create_documents_df(spark, [(1, content) for content in texts], NUM_TASKS)
    with task_metrics(spark, tmp_path / "log") as stages:
        (merged_row,) = collect_records(
            sketcher.merge_by(
                docs_df.withColumn("sketch", sketcher.sketch("text")), ["doc_id"]
            )
        )
    assert (
        merged_row["sketch"]
        == create_documents_df(spark, [(1, text(texts))])
        .select(sketcher.sketch("text"))
        .first()[0]
    )
    assert max_task_read_share(stages, min_rows=90_000) < 0.25
