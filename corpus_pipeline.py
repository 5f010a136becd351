"""From raw documents to token ids: language filter, near-duplicate and passage removal, decontamination, encoding.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve their input columns, regardless of name. Every stage accepts texts of any length and returns an empty
DataFrame for empty input.

    spark-submit corpus_pipeline.py TABLES OUTPUT [--progress FOLDER]
"""

from __future__ import annotations

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from tidegauge.llm.bpe import BytePairCodec, read_ranks
from tidegauge.llm.columns import sanitize_text, with_struct_fields
from tidegauge.llm.decontamination import with_leaks
from tidegauge.llm.language import fit_language_model, identify_languages
from tidegauge.llm.near_duplicates import drop_near_duplicates
from tidegauge.llm.queries import MULTILINGUAL_RANKS, read_corpus_table, tokenizer_file
from tidegauge.llm.substrings import remove_repeated_spans
from tidegauge.session import build_session, new_scratch_path
from tidegauge.sources.snapshots import SnapshotStore

# Scores below this indicate a near tie between two languages. A document that only quotes another language scores higher.
MIN_LANGUAGE_SCORE = 0.2


def _wrap_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, packing the other columns into a struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unwrap_columns(docs: DataFrame) -> DataFrame:
    return docs.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the documents' labels, set ``lang`` to the prediction, and drop low-confidence rows.

    Documents with null text or no letters are dropped. If no document has a label, none can be identified.
    """
    identified_df = identify_languages(
        _wrap_columns(docs), fit_language_model(docs)
    ).where(col("score") >= MIN_LANGUAGE_SCORE)
    return _unwrap_columns(
        identified_df.withColumn("row", col("row").withField("lang", col("lang_pred")))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents connected by 80% five-word shingle similarity, keeping one row with each group's lowest id.

    Documents with a null id or no words are never matched and are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 13 or more words that occur in an earlier document, and recompute ``n_chars`` for changed rows.

    Documents that lose all their words are dropped. Documents with a null id or no words pass through unchanged.
    """
    deduplicated_df = remove_repeated_spans(_wrap_columns(docs)).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    return _unwrap_columns(
        deduplicated_df.withColumn("row", col("row").withField("n_chars", n_chars))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``. Null text never matches."""
    annotated_df = with_leaks(
        _wrap_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_columns(annotated_df.where("size(leaks) = 0"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids`` and a round-trip check for each row. Null text is treated as empty."""
    codec = BytePairCodec(spark, read_ranks(tokenizer_file(MULTILINGUAL_RANKS)))
    return with_struct_fields(
        docs.select("doc_id", "text"), codec.round_trip("text")
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (col("decoded") == sanitize_text().cast("binary")).alias("decodes_to_text"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, progress: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Each stage's output is written to Parquet and read back.

    Args:
        progress: Checkpoint directory; defaults to a new path in the shared scratch directory. A stage is skipped if
            it has a completed checkpoint for the same input file names, so an interrupted run can resume. Use a new
            directory after changing the stages, the benchmark or the contents of a file.
    """
    docs = read_corpus_table(spark, sf_dir)
    progress = progress or new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        store = SnapshotStore(spark, f"{progress}/{name}")
        input_paths_hash = hashlib.sha256(
            "\n".join(sorted(docs.inputFiles())).encode()
        ).hexdigest()
        if store.label() != input_paths_hash:
            store.replace("rows", stage(spark, docs, sf_dir), label=input_paths_hash)
        docs = store.read("rows")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    parser.add_argument(
        "--progress",
        help="a folder for the stages' results; give it again to resume a stopped run",
    )
    args = parser.parse_args()
    run(build_session(), args.tables, args.progress).write.parquet(args.output)


if __name__ == "__main__":
    main()
