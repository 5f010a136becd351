"""Predefined queries. Each applies one operator to a full table in a dataset folder and returns per-row results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    crc32,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tidegauge.llm.bpe import BytePairCodec, read_ranks
from tidegauge.llm.columns import sanitize_text, with_struct_fields
from tidegauge.llm.decontamination import with_leaks
from tidegauge.llm.language import fit_language_model, identify_languages
from tidegauge.llm.minhash import SimilarityConfig
from tidegauge.llm.near_duplicates import find_near_duplicate_groups
from tidegauge.llm.records import read_token_records, write_token_records
from tidegauge.llm.substrings import remove_repeated_spans
from tidegauge.llm.toxicity import fit_toxicity_model, score_toxicity
from tidegauge.llm.url_filter import ALLOW, BLOCK, build_rule_index, apply_url_rules
from tidegauge.session import new_scratch_path
from tidegauge.sources.dataset import Dataset
from tidegauge.sources.readers import scan_any

RECORD_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.7
# Host, path and verdict of each URL rule.
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def read_corpus_table(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read ``<table>.parquet`` from ``folder``."""
    return scan_any(spark, Dataset(folder).source(table))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def is_held_out() -> Column:
    """Flag the third of the documents that is held out from training for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def repeated_span_report(spark: SparkSession, folder: str) -> DataFrame:
    """Remove spans of 13+ words seen in earlier documents, and report word counts and a hash of the remaining words."""
    deduped_df = remove_repeated_spans(
        read_corpus_table(spark, folder).select("doc_id", "text"), min_words=13
    )
    normalized_text = trim(regexp_replace(sanitize_text(), r"\s{2,}|[\t-\r]", " "))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the documents through token record files and report each record's token offset, length and checksum."""
    output_path = new_scratch_path(spark, "token-records")
    write_token_records(
        read_corpus_table(spark, folder),
        output_path,
        tokenizer_file(RECORD_TOKENIZER),
        END_OF_DOCUMENT,
    )
    records_df = read_token_records(spark, output_path, packed=True)
    return records_df.selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply ``URL_RULES`` to every page URL. Pages that match no rule are allowed."""
    rule_index = build_rule_index(
        spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    )
    verdicts_df = apply_url_rules(
        read_corpus_table(spark, folder, "pages").select("page_id", "url"), rule_index
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a toxicity model on the training split and score every document."""
    docs_df = read_corpus_table(spark, folder).select("doc_id", "text")
    model = fit_toxicity_model(
        docs_df, read_corpus_table(spark, folder, "labels").where(~is_held_out())
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs_df, model).select(
        "doc_id", is_held_out(), "score", predicted.alias("predicted")
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the multilingual vocabulary, and hash the token ids and decoded bytes."""
    codec = BytePairCodec(spark, read_ranks(tokenizer_file(MULTILINGUAL_RANKS)))
    round_trip_df = with_struct_fields(
        read_corpus_table(spark, folder).select("doc_id", "text"),
        codec.round_trip("text"),
    )
    return round_trip_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 80% Jaccard threshold on four-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, folder), SimilarityConfig(shingle_words=4)
    ).drop("text_key")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a language classifier on the training split and predict the language of every document."""
    docs_df = read_corpus_table(spark, folder)
    predictions_df = identify_languages(
        docs_df.select("doc_id", "text"),
        fit_language_model(docs_df.where(~is_held_out())),
    )
    return predictions_df.select(
        "doc_id", is_held_out(), "lang_pred", "score", "family_pred"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's contamination flag, leaked benchmark items and minimum edit distance of any match."""
    docs_df = read_corpus_table(spark, folder).select("doc_id", "text")
    return with_leaks(docs_df, read_corpus_table(spark, folder, "benchmark")).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("item_ids"),
        array_min("leaks.edits").alias("min_edits"),
    )
