"""Tests for bottom-k sketches against exact shingle sets."""

import statistics

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_extra_columns,
    get_physical_plan,
    generate_words,
    text,
    with_extra_columns,
    words,
)
from tests.support import create_df, collect_records
from tidegauge.llm.fingerprints import BottomKSketcher, sketch_from_text, sketch_to_text


def shingles(content):
    tokens = words(content)
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, 1))
        if tokens
    }


def compare_sketches(spark, pairs, sketcher=BottomKSketcher()):
    pairs_df = create_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "number long, a string, b string",
    )
    sketches_df = pairs_df.withColumns(
        {"a": sketcher.sketch("a"), "b": sketcher.sketch("b")}
    )
    metrics = (
        sketcher.resemblance("a", "b"),
        sketcher.containment("a", "b"),
        sketcher.distinct_count("a"),
    )
    return [row[1:] for row in sorted(sketches_df.select("number", *metrics).collect())]


def test_metrics_are_exact_for_small_sets(spark):
    tokens = generate_words(1, 44)
    pairs = [
        (text(tokens[:24]), text(tokens[14:])),
        ("a b", "a\n b"),
        ("a b", "b a"),
        (None, " "),
        ("", "x"),
        ("x", None),
    ]
    assert compare_sketches(spark, pairs) == [
        (6 / 40, 6 / 20, 20),
        (1, 1, 1),
        (0, 0, 1),
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]


def test_large_set_estimates_are_unbiased_and_within_error_bounds(spark):
    token_lists = (generate_words(seed, 3004) for seed in range(150))
    estimates = compare_sketches(
        spark, [(text(tokens[:1504]), text(tokens[500:])) for tokens in token_lists]
    )
    for values, expected, error_bound in zip(
        zip(*estimates), (1 / 3, 2 / 3, 1500), (0.045, 0.065, 1500 * 0.1)
    ):
        assert statistics.mean(values) == pytest.approx(expected, abs=error_bound / 4)
        assert statistics.stdev(values) < error_bound


def test_sketch_keeps_k_smallest_hashes_regardless_of_chunk_size(spark):
    docs_df = create_documents_df(
        spark, [(1, text(generate_words(1, 700), generate_words(1, 100)))]
    )
    sketchers = (
        BottomKSketcher(k=10**6),
        BottomKSketcher(),
        BottomKSketcher(part_shingles=1),
        BottomKSketcher(part_shingles=97),
    )
    all_hashes, *sketches = docs_df.select(
        *(sketcher.sketch("text") for sketcher in sketchers)
    ).first()
    assert len(all_hashes) == len(
        shingles(text(generate_words(1, 700), generate_words(1, 100)))
    )
    assert sketches == [sorted(all_hashes)[:128]] * 3


def test_merged_sketches_equal_full_text_sketch(spark):
    sketcher = BottomKSketcher()
    tokens = generate_words("whole", 2004)
    chunks = [
        (doc_id, text(tokens[start : start + 104]))
        for doc_id in (1, 1, None)
        for start in range(0, 2000, 100)
    ]
    sketches_df = create_documents_df(spark, [*chunks, (2, None)]).withColumn(
        "sketch", sketcher.sketch("text")
    )
    half_sketches = (
        sketcher.sketch(lit(text(half))) for half in (tokens[:1004], tokens[1000:])
    )
    full_sketch, merged_sketch = (
        spark.range(1)
        .select(sketcher.sketch(lit(text(tokens))), sketcher.merge(*half_sketches))
        .first()
    )
    merged_df = sketcher.merge_by(with_extra_columns(sketches_df), ["doc_id"])
    assert merged_sketch == full_sketch and dict(merged_df.collect()) == {
        1: full_sketch,
        None: full_sketch,
        2: [],
    }
    assert "WindowGroupLimit" in get_physical_plan(merged_df)


def test_handles_edge_case_rows_and_column_name_collisions_without_python_udfs(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, text(generate_words("long", 100_000))]
    docs_df = with_extra_columns(
        create_documents_df(spark, [(None, content) for content in texts]), "sketch"
    )
    sketches_df = docs_df.withColumn("sketch", BottomKSketcher().sketch("text"))
    rows = collect_records(
        sketches_df.withColumn("again", sketch_from_text(sketch_to_text("sketch")))
    )
    assert len(rows) == len(texts) and preserves_extra_columns(rows)
    assert all(
        len(row["sketch"]) == min(len(shingles(row["text"])), 128) for row in rows
    )
    assert all(row["again"] == row["sketch"] for row in rows)
    assert "Python" not in get_physical_plan(sketches_df)


def test_null_sketches_return_null_and_empty_input_returns_no_rows(spark):
    sketcher = BottomKSketcher()
    null_sketch_df = create_df(spark, [(None, [1])], "a array<long>, b array<long>")
    expressions = (
        operation("b", "a")
        for operation in (sketcher.merge, sketcher.resemblance, sketcher.containment)
    )
    assert set(
        null_sketch_df.select(sketcher.distinct_count("a"), *expressions).first()
    ) == {None}
    empty_df = create_documents_df(spark, []).withColumn(
        "sketch", sketcher.sketch("text")
    )
    assert collect_records(sketcher.merge_by(empty_df, ["doc_id"])) == []
