"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_extra_columns,
    get_physical_plan,
    generate_words,
    query_table,
    text,
    with_extra_columns,
    words,
)
from tests.support import assert_same_rows, create_df, collect_records
from tidegauge.llm import near_duplicates, queries, queries_sql
from tidegauge.llm.components import connected_components
from tidegauge.llm.minhash import UNIVERSE_BITS, SimilarityConfig
from tidegauge.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_groups_brute_force(rows, shingle_size):
    tokenized = [
        words((content or "").encode().lower().decode()) for _, content in rows
    ]
    shingles = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
            if tokens
        }
        for tokens in tokenized
    ]
    eligible = [
        i for i, (doc_id, _) in enumerate(rows) if doc_id is not None and shingles[i]
    ]
    edges = [
        (a, b)
        for a, b in combinations(eligible, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    for i, group in find_components(range(len(rows)), edges).items():
        min_doc_id = min(rows[member][0] for member in group)
        yield rows[i][0], len(shingles[i]), min_doc_id, min_doc_id == rows[i][0]


def assert_matches_brute_force(docs, rows, shingle_size):
    result = collect_records(
        find_near_duplicate_groups(docs, SimilarityConfig(shingle_size)).drop(
            "text_key"
        )
    )
    assert Counter(tuple(row.values()) for row in result) == Counter(
        find_groups_brute_force(rows, shingle_size)
    )


def mutate_words(original, num_changes, rng):
    mutated = list(original)
    for position in rng.sample(range(len(mutated)), num_changes):
        mutated[position] = f"w{rng.getrandbits(40)}"
    return mutated


def test_signature_is_minimum_under_each_circular_shift():
    config = SimilarityConfig()
    (shingles,) = config.shingle_sets(pa.array([text(generate_words(1, 3000))]))
    first_perm, shifts = config.permutations
    second_perm = shifts[:, 0]
    positions = first_perm[shingles >> (64 - UNIVERSE_BITS)]
    assert np.array_equal(
        np.sort(first_perm), np.arange(len(first_perm))
    ) and np.array_equal(np.sort(second_perm), np.sort(first_perm))
    expected = [
        second_perm[(positions + shift) % len(second_perm)].min()
        for shift in range(205)
    ]
    assert config.signature(shingles).tolist() == expected


def test_signatures_estimate_jaccard_and_pairs_at_threshold_share_a_bucket():
    config = SimilarityConfig(shingle_words=1)
    estimates = []
    for seed in range(300):
        pool = generate_words(seed, 100)
        shingle_sets = config.shingle_sets(pa.array([text(pool[:90]), text(pool[10:])]))
        signatures = np.stack([config.signature(shingles) for shingles in shingle_sets])
        estimates.append(np.mean(signatures[0] == signatures[1]))
        assert np.equal(*config.buckets(signatures)).any()
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.006)
    assert np.std(estimates) < 1.15 * np.sqrt(0.8 * 0.2 / 205)


def test_band_count_preserves_false_negative_rate_at_lower_threshold():
    assert (SimilarityConfig().bands, SimilarityConfig(min_percent=100).bands) == (
        41,
        1,
    )
    assert (1 - 0.5**3) ** SimilarityConfig(
        min_percent=50, band_size=3
    ).bands == pytest.approx(1e-7, rel=0.1)


@pytest.mark.parametrize("links_per_task", [150, 10**6])
def test_connected_components_are_independent_of_links_per_task(spark, links_per_task):
    rng = random.Random(2)
    path = rng.sample(range(1000, 9000), 300)
    edges = [
        *zip(path, path[1:]),
        *((-1, -leaf) for leaf in range(2, 300)),
        (7, 7),
        (-1, -2),
    ]
    edges += [(rng.randrange(400), rng.randrange(400)) for _ in range(220)]
    actual = collect_records(
        connected_components(create_df(spark, edges, "a long, b long"), links_per_task)
    )
    expected = find_components({node for edge in edges for node in edge}, edges)
    assert sorted(row["node"] for row in actual) == sorted(expected)
    assert all(row["component"] in expected[row["node"]] for row in actual)
    assert len({row["component"] for row in actual}) == len(set(expected.values()))


def test_chains_clusters_and_boilerplate_match_brute_force(spark):
    rng = random.Random(3)
    texts = [generate_words("tree", 120)]
    boilerplate = generate_words("boilerplate", 100)
    for _ in range(250):
        texts.append(mutate_words(rng.choice(texts), rng.randint(1, 4), rng))
    texts += [
        mutate_words(generate_words("cloud", 90), rng.randint(1, 3), rng)
        for _ in range(200)
    ]
    texts += [
        boilerplate + generate_words(seed, rng.randrange(3, 60)) for seed in range(150)
    ]
    texts += [
        generate_words("sliding", 400)[start : start + 100]
        for start in range(0, 300, 9)
    ]
    rows = list(zip(rng.sample(range(10**6), len(texts)), map(text, texts)))
    assert_matches_brute_force(create_documents_df(spark, rows), rows, 4)


def test_skewed_buckets_need_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(4)
    pair_counts = []
    verify = near_duplicates._verify
    original = generate_words("original", 150)
    boilerplate = generate_words("boilerplate", 100)
    texts = [mutate_words(original, i % 9, rng) for i in range(1500)]
    texts += [
        boilerplate + generate_words(seed, rng.randrange(2, 80)) for seed in range(1500)
    ]

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    find_near_duplicate_groups(create_documents_df(spark, enumerate(map(text, texts))))
    assert sum(pair_counts) < 5 * len(texts)


def make_edge_case_rows():
    pool = generate_words("pool", 104)
    long_text = generate_words("long", 100_000)
    return [
        *enumerate(EDGE_CASE_TEXTS * 2, 100),
        (1, text(pool[:94])),
        (2, text(pool[10:])),
        (3, text(pool[21:], generate_words("just too far", 11))),
        (4, "Three short WORDS"),
        (5, "three\nshort  words"),
        (5, "three\nshort  words"),
        (6, "É x"),
        (7, "é x"),
        (7, text(pool[:94])),
        (None, text(pool[:94])),
        (8, text(long_text)),
        (8, text(long_text)),
        (-9, text(long_text[:70_000], generate_words("another end", 30_000))),
        (10, text(generate_words("another start", 500), long_text[500:])),
    ]


def test_handles_edge_cases_exact_threshold_and_column_name_collisions(spark):
    assert_matches_brute_force(
        with_extra_columns(
            create_documents_df(spark, make_edge_case_rows()), "kept", "n_shingles"
        ),
        make_edge_case_rows(),
        5,
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(create_documents_df(spark, make_edge_case_rows()), "kept")
    )
    plan_above_scan = get_physical_plan(deduplicated_df).partition("Scan")[0]
    assert plan_above_scan.count("Exchange hashpartitioning") == 1
    actual = collect_records(deduplicated_df)
    keep_flags = (
        keep for *_, keep in find_groups_brute_force(make_edge_case_rows(), 5)
    )
    expected = {row for row, keep in zip(make_edge_case_rows(), keep_flags) if keep}
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(expected)
    assert preserves_extra_columns(actual) and {row["kept"] for row in actual} == {
        "mine"
    }


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_records(find_near_duplicate_groups(create_documents_df(spark, [])))
        == []
    )


def test_report_matches_reference_sql(spark, sample_tables):
    expected = query_table(
        sample_tables, "documents", queries_sql.NEAR_DUPLICATE_REPORT
    )
    assert_same_rows(queries.near_duplicate_report(spark, sample_tables), expected)
