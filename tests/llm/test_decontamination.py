"""Tests for benchmark leak detection against brute-force passage alignment. All benchmark items are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_extra_columns,
    get_physical_plan,
    generate_words,
    read_table_rows,
    text,
    with_extra_columns,
)
from tests.support import create_df, collect_records
from tidegauge.llm import decontamination, queries
from tidegauge.llm.decontamination import (
    PassageIndex,
    MatchTolerance,
    normalize,
    with_leaks,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def min_edit_distance(passage, content):
    offsets = np.arange(len(content) + 1)
    costs = np.zeros_like(offsets)
    for character in passage:
        costs = np.minimum(
            costs + 1,
            np.concatenate([costs[:1] + 1, costs[:-1] + (content != character)]),
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


def find_leaks_brute_force(content, items, tolerance):
    for item_id, item in items:
        candidates = [
            (min_edit_distance(passage, normalize(content)), -len(passage))
            for passage in tolerance.passages(item)
        ]
        if matches := [
            (edits, neg_length)
            for edits, neg_length in candidates
            if edits <= tolerance.budget(-neg_length)
        ]:
            yield {
                "item_id": item_id,
                "edits": min(matches)[0],
                "passage_chars": -min(matches)[1],
            }


def apply_random_edits(content, n_edits, rng, edit_types):
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randrange(len(content)), rng.choice(
            edit_types
        )
        content = (
            content[:position]
            + rng.choice("abcd") * n_inserted
            + content[position + n_deleted :]
        )
    return content


@pytest.mark.parametrize(
    "tolerance",
    [MatchTolerance(), MatchTolerance(15, 20, 8, 4), MatchTolerance(0, 30, 10, 5)],
)
@pytest.mark.parametrize("step", [61, 1 << 16])
def test_index_search_matches_brute_force_leaks_and_edit_distances(
    monkeypatch, tolerance, step
):
    monkeypatch.setattr(decontamination, "_CHARS_AT_ONCE", step)
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", step)
    monkeypatch.setattr(decontamination, "_BANDS_AT_ONCE", step)
    rng = random.Random(step)

    def generate_noise(length):
        return "".join(rng.choices("abcd", k=length))

    items = list(
        enumerate(
            [*(generate_noise(rng.randrange(5, 260)) for _ in range(7)), "ab" * 20]
        )
    )
    texts = ["ab" * 200, "", generate_noise(12), generate_noise(300)]
    for _ in range(80):
        item = rng.choice(items)[1]
        edit_types = rng.choice([[(1, 0)], [(0, 1)], [(1, 0), (0, 1), (1, 1)]])
        edited_item = apply_random_edits(
            item, rng.randrange(len(item) // 5 + 1), rng, edit_types
        )
        texts.append(
            generate_noise(rng.choice([0, 70]))
            + edited_item
            + generate_noise(rng.choice([0, 33]))
        )
    expected = [
        list(find_leaks_brute_force(content, items, tolerance)) for content in texts
    ]
    index = PassageIndex(items, tolerance)
    actual = index.search(texts).to_pylist()
    assert index.search(texts[::-1]).to_pylist() == actual[::-1]
    for content, leaks in zip(texts, actual):
        for leak in leaks:
            span = content[leak.pop("start") : leak.pop("end")]
            assert abs(len(span) - leak["passage_chars"]) <= leak["edits"]
            assert list(
                find_leaks_brute_force(span, [items[leak["item_id"]]], tolerance)
            ) == [leak]
    assert actual == expected
    assert any(expected) and not all(expected)


def test_span_locates_first_occurrence_in_original_text():
    item = "welche strasse führt zum grossen fluss"
    raw_text = "Welche  Straße -- führt\nzum GROßEN Fluß"
    texts = [raw_text, f"Maße 🙂 ﬁ İ: «{raw_text}?» Noch einmal: {item}"]
    results = PassageIndex([(1, item)], MatchTolerance()).search(texts).to_pylist()
    spans = [(leak["start"], leak["end"]) for (leak,) in results]
    assert spans == [
        (content.index(raw_text), content.index(raw_text) + len(raw_text))
        for content in texts
    ]


def test_passage_does_not_match_across_document_boundaries():
    item = text(generate_words(1, 20))
    assert PassageIndex([(1, item)], MatchTolerance()).search(
        [item[:70], item[70:]]
    ).to_pylist() == [[], []]


@pytest.mark.parametrize("block_chars", [400, 250_000])
def test_handles_edge_case_rows_and_column_name_collisions_for_any_block_size(
    spark, block_chars
):
    short_item = generate_words("short", 15)
    long_item = generate_words("long", 90)
    null_id_item = generate_words("nameless", 12)
    items = [
        (1, text(short_item)),
        (1, text(short_item)),
        (2, text(long_item)),
        (None, text(null_id_item)),
        (3, None),
        (4, "yes"),
    ]
    expected = {
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
        "yes": [],
        text(short_item[::-1]): [],
        ",\n".join(short_item).upper(): [1],
        text(short_item[:7], ["other"], short_item[8:]): [1],
        text(generate_words(1, 9), long_item[30:65]): [2],
        text(long_item, null_id_item, short_item, short_item): [None, 1, 2],
        text(generate_words("padding", 100_000), short_item): [1],
    }
    docs_df = with_extra_columns(
        create_documents_df(spark, [(None, content) for content in expected] * 2),
        "leaks",
    )
    rows = collect_records(
        with_leaks(
            docs_df,
            with_extra_columns(create_df(spark, items, BENCHMARK_SCHEMA)),
            block_chars=block_chars,
        )
    )
    assert len(rows) == 2 * len(expected) and preserves_extra_columns(rows)
    assert all(
        [leak["item_id"] for leak in row["leaks"]] == expected[row["text"]]
        for row in rows
    )


def test_handles_empty_benchmark_or_documents(spark):
    assert (
        collect_records(
            with_leaks(
                create_documents_df(spark, [(1, "words")]),
                create_df(spark, [], BENCHMARK_SCHEMA),
            )
        )[0]["leaks"]
        == []
    )
    assert (
        collect_records(
            with_leaks(
                create_documents_df(spark, []),
                create_df(spark, [(1, "words " * 9)], BENCHMARK_SCHEMA),
            )
        )
        == []
    )


def test_report_includes_all_verbatim_leaks_and_no_false_positives(
    spark, sample_tables
):
    items = {
        str(item["item_id"]): item["text"].lower()
        for item in read_table_rows(sample_tables, "benchmark")
    }
    texts = {
        doc["doc_id"]: (doc["text"] or "").lower()
        for doc in read_table_rows(sample_tables, "documents")
    }
    report_df = queries.benchmark_leaks(spark, sample_tables)
    rows = collect_records(report_df)
    assert (
        len(rows) == len(texts)
        and any(row["contaminated"] for row in rows)
        and "Exchange" not in get_physical_plan(report_df)
    )
    for row in rows:
        content, matched_ids = texts[row["doc_id"]], set(
            filter(None, row["item_ids"].split(","))
        )
        assert {
            item_id for item_id, item in items.items() if item in content
        } <= matched_ids
        assert len(
            list(
                find_leaks_brute_force(
                    content,
                    [(item_id, items[item_id]) for item_id in matched_ids],
                    MatchTolerance(),
                )
            )
        ) == len(matched_ids)
