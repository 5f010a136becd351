"""Tests for toxicity scoring, using hand-computed features and held-out accuracy. The insults are made-up words."""

import random
import statistics

import numpy as np
import pyarrow as pa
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
from tidegauge.llm import queries
from tidegauge.llm.toxicity import fit_toxicity_model, score_toxicity
from tidegauge.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    extract_dense_features,
    distinct_terms,
)

INSULTS = ["grobnik", "slurgot", "vexling"]
NEUTRAL = generate_words("neutral", 300)
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_comment(seed, insults=()):
    return text(random.Random(seed).choices(NEUTRAL, k=40), list(insults))


def test_dense_features_match_hand_computed_values():
    lexicon = Lexicon(["grobnik", "grobn*"], np.array([[0.0, 0.0], [0.8, 0.5]]))
    texts = pa.array(
        ["You GROBNIK! a b c d e f gr0bn1k, grobnest", "you", "grobnik", ""]
    )
    rows = [
        dict(zip(FEATURES, row))
        for row in extract_dense_features(texts, np.array([1, 1, 1, 1]), lexicon)
    ]
    assert rows[0] == pytest.approx(
        {
            **{"word_density": 0.16, "word_total": 1.6, "word_peak": 0.8},
            **{
                "short_stem_density": 0.15,
                "short_stem_total": 1.5,
                "short_stem_peak": 0.5,
            },
            **{"long_stem_density": 0, "long_stem_total": 0, "long_stem_peak": 0},
            **{"second_person_rate": 0.1, "second_person_proximity": 1.3},
            **{"capitals_rate": 0.1, "punctuation_rate": 0.1, "obfuscation_rate": 0.1},
        }
    )
    assert rows[2]["second_person_proximity"] == 0 and not any(rows[3].values())
    assert (
        extract_dense_features(texts, np.zeros(4, int), lexicon)[
            0, FEATURES.index("word_total")
        ]
        == 0
    )


def test_distinct_terms_returns_unique_words_and_stems():
    terms = distinct_terms(pa.array(["Grobniks, grobniks ok !!", ""])).to_pylist()
    assert list(map(sorted, terms)) == [["grobn*", "grobnik*", "grobniks", "ok"], []]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_comment(seed, INSULTS[seed % 3 :] if seed % 5 == 0 else ()))
        for seed in range(600)
    ]
    rows += [rows[0], (None, "no id"), (700, None), (701, "no label")]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(600)] + [
        (0, 0),
        (None, 1),
        (700, 0),
        (701, None),
        (999, 1),
    ]
    return fit_toxicity_model(
        with_extra_columns(create_documents_df(spark, rows)),
        create_df(spark, labels, LABELS_SCHEMA),
        max_examples=500,
        trees=5,
    )


def test_detects_plain_and_obfuscated_insults_without_false_positives(spark, model):
    toxic = [
        generate_comment(1000, ["vexling"]),
        generate_comment(1001, ["V3XL1NG!"]),
        generate_comment(1002, ["v.e.x.l.i.n.g", "$lurgot"]),
    ]
    clean = [generate_comment(seed) for seed in range(2000, 2050)]
    scored_df = score_toxicity(
        create_documents_df(spark, enumerate(toxic + clean)), model
    )
    scores = [row["score"] for row in collect_records(scored_df, "doc_id")]
    assert min(scores[:3]) >= 0.7 and max(scores[3:]) < 0.1
    assert set(INSULTS) <= set(model.lexicon.terms) and not set(NEUTRAL) & set(
        model.lexicon.terms
    )


def test_detects_known_words_absent_from_training_data(spark, model):
    rows = [
        (seed, generate_comment(seed, INSULTS[:1] if seed % 5 == 0 else ()))
        for seed in range(300)
    ]
    labels = create_df(
        spark, [(seed, int(seed % 5 == 0)) for seed, _ in rows], LABELS_SCHEMA
    )
    known_words_model = fit_toxicity_model(
        create_documents_df(spark, rows), labels, trees=3, known_words=["Drazzock"]
    )
    docs = create_documents_df(
        spark, [(1, generate_comment(1000, ["dr4zzock!"])), (2, generate_comment(1001))]
    )
    for fitted_model, expected in (
        (known_words_model, [True, False]),
        (model, [False, False]),
    ):
        assert [
            row["score"] >= 0.7
            for row in collect_records(score_toxicity(docs, fitted_model), "doc_id")
        ] == expected
    with pytest.raises(ValueError, match="single words"):
        fit_toxicity_model(docs, labels, known_words=["you drazzock"])


def test_handles_edge_cases_and_column_name_collisions(spark, model):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, text(NEUTRAL * 300)]
    docs = with_extra_columns(
        create_documents_df(spark, [(None, content) for content in texts]),
        "score",
        "probability",
    )
    rows = collect_records(score_toxicity(docs, model))
    assert (
        len(rows) == len(texts)
        and preserves_extra_columns(rows)
        and all(0 <= row["score"] < 0.1 for row in rows)
    )
    assert (
        score_toxicity(
            create_documents_df(spark, [(1, text(NEUTRAL * 300, INSULTS * 2000))]),
            model,
        )
        .first()
        .score
        >= 0.7
    )
    assert collect_records(score_toxicity(create_documents_df(spark, []), model)) == []


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1), ([(1, 0), (2, 1)], 0.5)],
)
def test_falls_back_to_base_rate_with_too_few_labels(spark, labels, score):
    docs = create_documents_df(spark, [(1, "one"), (2, "two")])
    model = fit_toxicity_model(docs, create_df(spark, labels, LABELS_SCHEMA), trees=2)
    assert [row["score"] for row in collect_records(score_toxicity(docs, model))] == [
        score
    ] * 2


def test_held_out_scores_meet_accuracy_thresholds(spark, sample_tables):
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample_tables, "labels")
    }
    scored_df = queries.toxicity_scores(spark, sample_tables)
    rows = [
        row
        for row in collect_records(scored_df)
        if row["held_out"] and row["doc_id"] in labels_by_id
    ]
    assert (
        statistics.mean(row["predicted"] for row in rows if labels_by_id[row["doc_id"]])
        >= 0.6
    )
    assert (
        statistics.mean(
            row["predicted"] for row in rows if not labels_by_id[row["doc_id"]]
        )
        <= 0.02
    )
    assert (
        statistics.mean(
            (row["score"] - labels_by_id[row["doc_id"]]) ** 2 for row in rows
        )
        < 0.05
    )
    assert "Exchange" not in get_physical_plan(scored_df)
