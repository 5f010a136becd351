"""Tests for substring deduplication, checked against a brute-force sliding-window search."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_extra_columns,
    generate_words,
    query_table,
    text,
    with_extra_columns,
    words,
)
from tests.support import assert_same_rows, collect_records
from tidegauge.llm import queries, queries_sql, routing
from tidegauge.llm.automaton import SuffixAutomaton
from tidegauge.llm.substrings import remove_repeated_spans


def deduplicate_spans_brute_force(rows, window_size):
    first_doc_by_window = {}
    for doc_id, content in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        tokens = words(content)
        for start in range(len(tokens) - window_size + 1):
            first_doc_by_window.setdefault(
                tuple(tokens[start : start + window_size]), doc_id
            )
    for doc_id, content in rows:
        tokens, removed_positions = words(content), set()
        for start in range(len(tokens) - window_size + 1):
            if (
                doc_id is not None
                and first_doc_by_window[tuple(tokens[start : start + window_size])]
                < doc_id
            ):
                removed_positions.update(range(start, start + window_size))
        yield doc_id, len(tokens), len(removed_positions), " ".join(
            word for i, word in enumerate(tokens) if i not in removed_positions
        )


def assert_matches_brute_force(result, rows, window_size):
    actual = [
        (row["doc_id"], row["n_words"], row["n_removed"], " ".join(words(row["text"])))
        for row in result
    ]
    assert Counter(actual) == Counter(deduplicate_spans_brute_force(rows, window_size))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abc", max_size=12), max_size=5),
    st.text("abcd", max_size=15),
    st.integers(0, 5),
)
def test_matching_statistics_return_longest_matches_in_earlier_documents(
    passages, query, doc_id
):
    automaton = SuffixAutomaton()
    for passage_id, passage in enumerate(passages):
        automaton.add(passage_id, map(str.encode, passage))
    expected_lengths = [
        max(
            (
                n
                for n in range(end + 1)
                if any(query[end - n : end] in earlier for earlier in passages[:doc_id])
            ),
            default=0,
        )
        for end in range(1, len(query) + 1)
    ]
    assert (
        list(automaton.matching_statistics(doc_id, map(str.encode, query)))
        == expected_lengths
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (5, "a b c d"),
        (7, "x\ny a  b\tc d z\n\nb c\na b c\n"),
        (6, "q r s q r s A B C"),
        (9, "b c d"),
    ]
    result = collect_records(
        remove_repeated_spans(create_documents_df(spark, rows), min_words=3), "doc_id"
    )
    assert [row["text"] for row in result] == [
        "a b c d",
        "q r s q r s A B C",
        "x\ny z\n\nb c",
        "",
    ]
    assert result[2]["removed_spans"] == [
        {"start": 2, "end": 6},
        {"start": 9, "end": 12},
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 3000, 10**6])
def test_matches_brute_force_for_any_broadcast_limit(spark, broadcast_bytes):
    rng = random.Random(1)
    rows = [
        (doc_id, text(rng.choices("abc", k=rng.randrange(60))))
        for doc_id in rng.sample(range(-999, 999), 200)
    ]
    deduplicated_df = remove_repeated_spans(
        create_documents_df(spark, rows, 5),
        7,
        shard_bytes=500,
        broadcast_bytes=broadcast_bytes,
    )
    assert_matches_brute_force(collect_records(deduplicated_df), rows, 7)


def test_handles_edge_cases_and_column_name_collisions(spark):
    passage = generate_words("passage", 20)
    long_text = generate_words("long", 120_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, text(passage)),
        (None, text(generate_words("only without an id", 15))),
        (1, text(passage)),
        (1, text(passage)),
        (1, text(generate_words(1, 5), passage)),
        (2, text(passage[:12], ["gap"], passage[3:16])),
        (
            2,
            text(
                generate_words(2, 30), passage, generate_words("only without an id", 15)
            ),
        ),
        (3, text(["same"] * 500)),
        (4, text(["same"] * 900)),
        (4, text(["same"] * 900)),
        (-(2**63), text(long_text)),
        (2**63 - 1, text(generate_words(3, 9), long_text[50:-1], generate_words(4, 9))),
    ]
    result = collect_records(
        remove_repeated_spans(
            with_extra_columns(
                create_documents_df(spark, rows), "n_words", "removed_spans"
            )
        )
    )
    assert_matches_brute_force(result, rows, 13)
    assert preserves_extra_columns(result)
    assert set(enumerate(EDGE_CASE_TEXTS, 100)) <= {
        (row["doc_id"], row["text"]) for row in result
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_records(remove_repeated_spans(create_documents_df(spark, []))) == []


def test_window_shared_by_all_documents_does_not_skew_buckets():
    batches = [
        pa.record_batch(
            {
                "doc_id": np.arange(first_id, first_id + 50),
                "text": [text(generate_words("boilerplate", 13))] * 50,
            }
        )
        for first_id in range(0, 10_000, 50)
    ]
    bucket_sizes = Counter()
    for block in pa.Table.from_batches(
        routing._partition_window_hashes(iter(batches), 13, 16)
    ).to_pylist():
        bucket_sizes[block["bucket"]] += len(block["values"])
    assert max(bucket_sizes.values()) < 2.5 * bucket_sizes.total() / 16


def test_report_matches_reference_sql(spark, sample_tables):
    expected = query_table(sample_tables, "documents", queries_sql.REPEATED_SPAN_REPORT)
    assert_same_rows(queries.repeated_span_report(spark, sample_tables), expected)
