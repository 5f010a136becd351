"""Synthetic texts and DataFrame helpers for testing the corpus operators."""

from __future__ import annotations

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally and that could collide with input columns.
INTERNAL_COLUMN_NAMES = (
    "text_key",
    "count",
    "start",
    "shard",
    "bucket",
    "node",
    "component",
    "digest",
    "features",
    "margin",
    "prediction",
    "draw",
    "place",
    "fold",
    "toxic",
    "row",
    "part",
    "piece",
    "a.b c",
)
# Edge cases for text splitting and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "  it's  they'll\n\n've 12 3.5%  \n",
    "no\u00a0break \u00a0 x\u2003 \u3000\n y\u0085 z \x1c \x00 end ",
    "日本語のテキスト 한국어 ÉÇÀ straße İstanbul e\u0301 👩‍👩‍👧 🙂🙂",
    "<|endoftext|> and <s>",
    "a" * 20_001,
]
# Batches of short texts that combine every kind of whitespace with every kind of token.
WHITESPACE_AND_SYMBOL_TEXTS = st.lists(
    st.text(" \n\t\r\x1c\u00a0\u0085\u2003\u3000'stlaé日1².!©’🙂", max_size=30),
    min_size=1,
    max_size=6,
)
# Languages in the same family share most of their syllables.
NORTH = "sk en ing st or det ha li ve"
SOUTH = "la co ri te do mi pa ne so"
SYLLABLES = {
    "da": f"{NORTH} ød",
    "sv": f"{NORTH} är",
    "nb": f"{NORTH} kj",
    "es": f"{SOUTH} ción",
    "pt": f"{SOUTH} ção",
    "zz": "日 本 語 の",
}


def generate_words(seed: object, n_words: int) -> list[str]:
    """Generate a reproducible list of random words that is effectively unique to the seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 9)))
        for _ in range(n_words)
    ]


def generate_text(language: str, seed: object, n_words: int = 60) -> str:
    """Generate random text from a language's syllables."""
    rng = random.Random(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def text(*parts: list[str]) -> str:
    """Join lists of words into one space-separated string."""
    return " ".join(word for part in parts for word in part)


def words(content: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", content or "")


def create_documents_df(
    spark: SparkSession, rows, num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (``doc_id``, ``text``) rows."""
    return create_df(spark, list(rows), "doc_id long, text string").repartition(
        num_partitions
    )


def with_extra_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column with the sentinel value "mine" for each internal column name and each of ``extra_names``."""
    return df.withColumns(
        {name: lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *extra_names)}
    )


def preserves_extra_columns(rows: list[dict]) -> bool:
    """Return whether every column in ``INTERNAL_COLUMN_NAMES`` still has its sentinel value."""
    return all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)


def read_table_rows(folder: str, table: str) -> list[dict]:
    """Read a Parquet table from ``folder`` as a list of dicts."""
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()


def query_table(folder: str, table: str, query: str) -> list[dict]:
    """Run a DuckDB SQL query against one table in ``folder``."""
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(Path(folder, f"{table}.parquet")))
        return pa.table(connection.sql(query)).to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
