"""Tests for the corpus pipeline, using synthetic documents with a case targeting each stage."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.corpus import preserves_extra_columns, generate_text, with_extra_columns
from tests.support import create_df, collect_records, write_table
from tidegauge.llm.bpe import read_ranks
from tidegauge.llm.queries import MULTILINGUAL_RANKS, tokenizer_file

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RESULT_COLUMNS = (
    "score",
    "lang_pred",
    "kept",
    "n_words",
    "n_removed",
    "removed_spans",
    "leaks",
    "ids",
)
ITEM = generate_text("es", "item", 40)
PASSAGE = generate_text("da", "passage", 55)
CLEAN_TEXTS = {
    doc_id: generate_text(("da", "es")[doc_id % 2], doc_id, 150) for doc_id in range(20)
}
DIRTY_TEXTS = {
    100: None,
    101: "1234 5678",
    102: CLEAN_TEXTS[0].upper().replace("Ø", "ø"),
    104: CLEAN_TEXTS[2] + " sking",
    106: f"{generate_text('da', 106)}\n{PASSAGE}",
    108: f"{PASSAGE}\n{generate_text('da', 108)}",
    110: f"{CLEAN_TEXTS[4]} {CLEAN_TEXTS[6]}",
    111: f"{generate_text('es', 111)} {ITEM}",
    112: generate_text("da", "long", 100_000),
}


def rows():
    texts = [*CLEAN_TEXTS.items(), *DIRTY_TEXTS.items(), (1, CLEAN_TEXTS[1])]
    doc_rows = [
        (doc_id, content, ("da", "es")[doc_id % 2], "web", content and len(content))
        for doc_id, content in texts
    ]
    return [*doc_rows, (None, generate_text("es", "no id"), None, None, None)]


@pytest.fixture
def folder(spark, tmp_path):
    write_table(
        tmp_path / "documents.parquet", rows(), StructType.fromDDL(DOCUMENTS_SCHEMA)
    )
    write_table(
        tmp_path / "benchmark.parquet",
        [(1, ITEM)],
        StructType.fromDDL("item_id long, text string"),
    )
    return tmp_path


def test_each_stage_removes_expected_documents_and_preserves_schema(spark, folder):
    docs = with_extra_columns(
        create_df(spark, rows(), DOCUMENTS_SCHEMA), *RESULT_COLUMNS
    )
    input_dtypes = docs.dtypes
    remaining_ids = {row[0] for row in rows()}
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(folder)).write.parquet(str(folder / name))
        docs = spark.read.parquet(str(folder / name))
        rows_by_id = {row["doc_id"]: row for row in collect_records(docs)}
        removed_by_stage[name], remaining_ids = remaining_ids - set(rows_by_id), set(
            rows_by_id
        )
        assert docs.dtypes == input_dtypes
    assert list(removed_by_stage.values()) == [{100, 101}, {102, 104}, {110}, {111}]
    assert docs.count() == len(rows_by_id) and preserves_extra_columns(
        list(rows_by_id.values())
    )
    assert {row[name] for row in rows_by_id.values() for name in RESULT_COLUMNS} == {
        "mine"
    }
    assert all(
        rows_by_id[doc_id]["text"] == content
        for doc_id, content in {
            **CLEAN_TEXTS,
            106: DIRTY_TEXTS[106],
            112: DIRTY_TEXTS[112],
        }.items()
    )
    assert (rows_by_id[108]["text"], rows_by_id[108]["n_chars"]) == (
        generate_text("da", 108),
        len(generate_text("da", 108)),
    )
    assert (rows_by_id[None]["lang"], rows_by_id[None]["n_chars"]) == ("es", None)


def test_end_to_end_token_ids_decode_to_cleaned_texts(spark, folder):
    tokens = {
        rank: token
        for token, rank in read_ranks(tokenizer_file(MULTILINGUAL_RANKS)).items()
    }
    result = collect_records(corpus_pipeline.run(spark, str(folder)))
    decoded = {
        row["doc_id"]: b"".join(map(tokens.get, row["ids"])).decode() for row in result
    }
    assert decoded == {
        **CLEAN_TEXTS,
        106: DIRTY_TEXTS[106],
        108: generate_text("da", 108),
        112: DIRTY_TEXTS[112],
        None: generate_text("es", "no id"),
    }
    assert all(
        row["decodes_to_text"] and row["n_tokens"] == len(row["ids"]) for row in result
    )


def test_failed_run_resumes_after_last_completed_stage_unless_input_changes(
    spark, folder, monkeypatch
):
    def run_stages(input_dir, *conditions):
        started_stages = []

        def make_stage(index):
            return str(index), lambda _, docs, __: started_stages.append(
                index
            ) or docs.where(conditions[index])

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(map(make_stage, range(len(conditions))))
        )
        result = corpus_pipeline.run(spark, str(input_dir), str(folder / "progress"))
        return started_stages, [
            row["doc_id"] for row in collect_records(result, "doc_id")
        ]

    with pytest.raises(SparkRuntimeException, match="stopped"):
        run_stages(
            folder, "doc_id < 5", "raise_error('stopped') IS NULL", "doc_id != 3"
        )
    conditions = "doc_id < 5", "doc_id > 1", "doc_id != 3"
    assert run_stages(folder, *conditions) == ([1, 2], [2, 4])
    assert run_stages(folder, *conditions) == ([], [2, 4])
    write_table(
        folder / "other" / "documents.parquet",
        rows()[:2],
        StructType.fromDDL(DOCUMENTS_SCHEMA),
    )
    assert run_stages(folder / "other", *conditions) == ([0, 1, 2], [])


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_empty_input_and_null_rows(spark, folder, stage):
    assert (
        collect_records(
            stage(spark, create_df(spark, [], DOCUMENTS_SCHEMA), str(folder))
        )
        == []
    )
    nulls_df = with_extra_columns(
        create_df(spark, [(None,) * 5, (1, "", None, None, None)], DOCUMENTS_SCHEMA),
        *RESULT_COLUMNS,
    )
    drops_empty_texts = stage is corpus_pipeline.keep_identified_languages
    assert len(collect_records(stage(spark, nulls_df, str(folder)))) == (
        0 if drops_empty_texts else 2
    )
