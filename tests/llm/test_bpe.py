"""Tests for byte-level BPE, using round trips and tiktoken as the reference implementation."""

import unicodedata
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WHITESPACE_AND_SYMBOL_TEXTS,
    create_documents_df,
    preserves_extra_columns,
    generate_words,
    read_table_rows,
    text,
    with_extra_columns,
)
from tests.support import create_df, collect_records
from tidegauge.llm import queries
from tidegauge.llm.bpe import BytePairCodec, Vocabulary, read_ranks
from tidegauge.llm.perfect_hash import PerfectHash
from tidegauge.llm.pieces import SPLIT_PATTERN, PieceEncoder


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(queries.tokenizer_file(queries.MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(ranks)


@pytest.fixture(scope="module")
def codec(spark, ranks):
    return BytePairCodec(spark, ranks)


@pytest.mark.parametrize("size", [1, 2, 3, 10, 5000])
def test_hash_is_perfect_and_minimal(size):
    keys = [str(i).encode() for i in range(size)]
    perfect_hash = PerfectHash(keys)
    assert sorted(perfect_hash(keys)) == list(range(size))
    assert set(perfect_hash([b"x%d" % i for i in range(200)])) <= set(range(size))


def test_merges_by_rank_then_left_to_right_and_matches_whole_tokens_directly():
    tokens = [*(bytes([byte]) for byte in range(256)), b"bc", b"ab", b"aa", b"xyz"]
    small_vocabulary = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    encoded = small_vocabulary.encode(pa.array(["abc", "aaa", "xyz", "xyzx"]))
    actual_tokens = [[tokens[rank] for rank in ids] for ids in encoded.to_pylist()]
    assert actual_tokens == [
        [b"a", b"bc"],
        [b"aa", b"a"],
        [b"xyz"],
        [b"x", b"y", b"z", b"x"],
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


@settings(max_examples=400, deadline=None)
@given(texts=WHITESPACE_AND_SYMBOL_TEXTS)
def test_encoding_matches_tiktoken_for_whitespace_and_symbols(
    vocabulary, library, texts
):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(library, texts))
    assert vocabulary.decode(ids).to_pylist() == list(map(str.encode, texts))


def test_encoding_matches_tiktoken_for_assigned_unicode_characters(vocabulary, library):
    assigned_chars = [
        chr(code_point)
        for code_point in range(0x20000)
        if unicodedata.category(chr(code_point)) not in ("Cn", "Cs", "Co")
    ]
    content = "".join(f"a{character}1 {character} " for character in assigned_chars)
    assert vocabulary.encode(pa.array([content])).values.to_numpy().tolist() == library(
        content
    )


def test_cache_eviction_keeps_frequent_pieces_and_preserves_results(library):
    cache_misses = []

    def encode_pieces(pieces):
        cache_misses.extend(pieces.to_pylist())
        return pa.array(map(library, pieces.to_pylist()), pa.list_(pa.int32()))

    encoder = PieceEncoder(encode_pieces, capacity=3)
    for seed in range(5):
        content = text(generate_words(seed, 20), ["common"] * 3)
        assert encoder(pa.array([content])).to_pylist() == [library(content)]
    assert cache_misses.count(" common") == 1


def test_handles_edge_case_rows_and_column_name_collisions(spark, codec, library):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, text(generate_words("long", 100_000))]
    docs_df = with_extra_columns(
        create_documents_df(spark, [(None, content) for content in texts]), "ids"
    )
    rows = collect_records(
        docs_df.withColumn("ids", codec.encode("text")).withColumn(
            "decoded", codec.decode("ids")
        )
    )
    assert len(rows) == len(texts) and preserves_extra_columns(rows)
    assert all(row["ids"] == library(row["text"] or "") for row in rows)
    assert all(row["decoded"] == (row["text"] or "").encode() for row in rows)


def test_unknown_ids_decode_to_null(spark, codec, ranks):
    id_lists = [
        None,
        [],
        [ranks[b"a"], None],
        [-1],
        [len(ranks)],
        [ranks[b"\xff"], ranks[b"a"]],
    ]
    decoded_df = create_df(
        spark, enumerate(id_lists), "number long, ids array<int>"
    ).withColumn("ids", codec.decode("ids"))
    assert [row["ids"] for row in collect_records(decoded_df, "number")] == [
        None,
        b"",
        None,
        None,
        None,
        b"\xffa",
    ]


def test_replaces_invalid_utf8_bytes(spark, codec):
    # Synthetic text that is deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        malformed_df.select(codec.round_trip("text")["decoded"]).first()[0]
        == "a\ufffdb".encode()
    )


def test_empty_input_returns_no_rows(spark, codec):
    assert (
        collect_records(create_documents_df(spark, []).select(codec.round_trip("text")))
        == []
    )


def test_round_trip_report_matches_tiktoken(spark, sample_tables, library):
    expected = []
    for doc in read_table_rows(sample_tables, "documents"):
        ids = library(doc["text"] or "")
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), doc["text"] or "")
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sorted(queries.bpe_round_trip(spark, sample_tables).collect()) == sorted(
        expected
    )
