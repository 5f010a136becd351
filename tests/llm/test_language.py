"""Tests for language identification using held-out accuracy. Each language's words are generated from syllables."""

import statistics
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    preserves_extra_columns,
    get_physical_plan,
    generate_text,
    read_table_rows,
    with_extra_columns,
)
from tests.support import create_df, collect_records
from tidegauge.llm import queries
from tidegauge.llm.language import (
    OneVsOneClassifier,
    fit_language_model,
    identify_languages,
)


def create_labelled_df(spark, rows):
    return with_extra_columns(create_df(spark, rows, "lang string, text string"))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_text(language, seed))
        for language in SYLLABLES
        for seed in range(60)
    ]
    rows += [(None, "no label"), ("xx", None), ("xx", "1234"), *[rows[0]] * 500]
    return fit_language_model(create_labelled_df(spark, rows), texts_per_language=40)


def test_model_has_family_classifier_and_pairwise_classifiers_per_family(model):
    assert model.families.contestants == ("germanic", "romance", "other")
    shapes = {
        family: (classifier.contestants, classifier.weights.shape[1])
        for family, classifier in model.languages.items()
    }
    assert shapes == {
        "germanic": (("da", "nb", "sv"), 3),
        "romance": (("es", "pt"), 1),
        "other": (("zz",), 0),
    }


def test_distinguishes_closely_related_languages(model):
    is_correct = [
        model.predict(generate_text(language, seed))[1] == language
        for language in SYLLABLES
        for seed in range(100, 150)
    ]
    assert statistics.mean(is_correct) > 0.99


def test_unseen_language_has_low_score(model):
    assert (
        model.predict("это выдуманный текст на совсем другом языке")[2]
        < 0.5
        < model.predict(generate_text("da", 100))[2]
    )


def test_tie_resolves_to_first_class():
    assert OneVsOneClassifier(("a", "b", "c"), np.zeros((4, 3))).decide(
        np.array([1]), np.ones(1)
    ) == ("a", 0)


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    mostly_portuguese = (
        generate_text("da", 1, 5000) + " " + generate_text("pt", 1, 100_000)
    )
    expected = {
        None: "und",
        "": "und",
        "12 + 3 = 🙂": "und",
        generate_text("sv", 0).upper(): "sv",
        mostly_portuguese: "pt",
    }
    docs_df = with_extra_columns(
        create_documents_df(spark, [(None, content) for content in expected] * 2),
        "score",
        "lang_pred",
    )
    rows = collect_records(identify_languages(docs_df, model))
    assert len(rows) == 2 * len(expected) and preserves_extra_columns(rows)
    assert all(row["lang_pred"] == expected[row["text"]] for row in rows)
    assert all(
        row["score"] == 0 if row["lang_pred"] == "und" else 0.9 < row["score"] <= 1
        for row in rows
    )


def test_handles_no_labels_single_language_and_empty_input(spark, model):
    assert fit_language_model(create_labelled_df(spark, [])).predict("words") == (
        None,
        "und",
        0,
    )
    assert fit_language_model(create_labelled_df(spark, [("fr", "mots")])).predict(
        "words"
    ) == ("romance", "fr", 1)
    assert (
        collect_records(identify_languages(create_documents_df(spark, []), model)) == []
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_tables, tmp_path
):
    docs = sorted(
        read_table_rows(sample_tables, "documents"), key=lambda doc: doc["doc_id"]
    )
    held_out_mask = [zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1 for doc in docs]
    predictions_df = queries.language_predictions(spark, sample_tables)
    rows = collect_records(predictions_df, "doc_id")
    assert [
        row["held_out"] for row in rows
    ] == held_out_mask and "Exchange" not in get_physical_plan(predictions_df)
    assert (
        statistics.mean(
            row["lang_pred"] == doc["lang"]
            for row, doc in zip(rows, docs)
            if row["held_out"]
        )
        > 0.97
    )
    masked_docs = [
        {**doc, "lang": "xx"} if is_held_out else doc
        for doc, is_held_out in zip(docs, held_out_mask)
    ]
    pq.write_table(
        pa.Table.from_pylist(masked_docs[::-1]), tmp_path / "documents.parquet"
    )
    assert (
        collect_records(queries.language_predictions(spark, str(tmp_path)), "doc_id")
        == rows
    )
