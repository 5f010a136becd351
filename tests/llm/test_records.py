"""Tests for token records, checked against the tokenizers library and an independent reader of the file format."""

import random
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WHITESPACE_AND_SYMBOL_TEXTS,
    create_documents_df,
    generate_words,
    read_table_rows,
    text,
    with_extra_columns,
)
from tests.support import collect_records
from tidegauge.llm import queries
from tidegauge.llm.checksums import crc32c
from tidegauge.llm.library_tokenizer import LibraryTokenizer
from tidegauge.llm.records import (
    encode_records,
    read_token_records,
    decode_records,
    write_token_records,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.tokenizer_file(queries.RECORD_TOKENIZER)


def load_reference_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda content: tokenizer.encode(content or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[queries.RECORD_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    path = queries.tokenizer_file(request.param)
    return LibraryTokenizer(path), load_reference_encoder(path)


def java_crc32c(spark, content):
    checksum = spark._jvm.java.util.zip.CRC32C()
    checksum.update(content, 0, len(content))
    return checksum.getValue()


def read_sequentially(spark, folder):
    def masked_crc32c(content):
        crc = java_crc32c(spark, content)
        return (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32

    for file in sorted((folder / "records").iterdir()):
        content, format_char = file.read_bytes(), {".u2": "H", ".u4": "I"}[file.suffix]
        while content:
            length, length_crc = struct.unpack_from("<QI", content)
            payload, payload_crc = struct.unpack_from(f"<{length}sI", content, 12)
            assert (length_crc, payload_crc) == (
                masked_crc32c(content[:8]),
                masked_crc32c(payload),
            )
            yield [
                token_id
                for (token_id,) in struct.iter_unpack(f"<{format_char}", payload)
            ]
            content = content[16 + length :]


@settings(max_examples=300, deadline=None)
@given(texts=WHITESPACE_AND_SYMBOL_TEXTS)
def test_batch_encoding_matches_reference_encoder(encoders, texts):
    batch_tokenizer, reference_encoder = encoders
    assert batch_tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(reference_encoder, texts)
    )


def test_crc32c_matches_standard_check_value_and_java(spark):
    assert crc32c([b"123456789"]).tolist() == [0xE3069283] and crc32c([]).tolist() == []
    payloads = [
        random.Random(size).randbytes(size)
        for size in (*range(260), 4092, 4093, 1_000_003)
    ] + [bytes(500)]
    assert crc32c(payloads).tolist() == [
        java_crc32c(spark, payload) for payload in payloads
    ]


def test_decode_detects_corrupt_and_truncated_records():
    record, empty_record = encode_records([b"payload", b""])
    assert decode_records([record, empty_record]) == [b"payload", b""]
    for offset in range(len(record)):
        # Deliberately corrupt a synthetic record by truncating it or flipping a bit.
        truncated = record[:offset]
        flipped = record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        assert decode_records([truncated, record, flipped]) == [None, b"payload", None]


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, tokenizer_file, end_id
):
    folder = tmp_path / "a folder"
    encode = load_reference_encoder(tokenizer_file)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "tie"),
        (3, "tie"),
        (-5, text(generate_words("long", 100_000))),
    ]
    write_token_records(
        with_extra_columns(create_documents_df(spark, rows), "offset", "file"),
        str(folder),
        tokenizer_file,
        end_id,
    )
    actual = collect_records(read_token_records(spark, str(folder)))
    assert [row["doc_id"] for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert sorted((row["ids"], row["doc_id"]) for row in actual) == sorted(
        ([*encode(content), end_id], doc_id) for doc_id, content in rows
    )
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(len(row["ids"]) for row in actual[:-1]),
    ]
    assert list(read_sequentially(spark, folder)) == [row["ids"] for row in actual]


@pytest.fixture
def written(spark, tmp_path, tokenizer_file):
    docs = create_documents_df(
        spark,
        [(doc_id, text(generate_words(doc_id, doc_id % 17))) for doc_id in range(200)],
    )
    write_token_records(docs, str(tmp_path), tokenizer_file, 2)
    return tmp_path


def test_seed_shuffles_all_records_deterministically(spark, written):
    stored_order, *shuffled = (
        collect_records(read_token_records(spark, str(written), seed))
        for seed in (None, 1, 1, 2)
    )
    assert stored_order != shuffled[0] == shuffled[1] != shuffled[2]
    assert all(
        sorted(rows, key=lambda row: row["start"]) == stored_order for rows in shuffled
    )


def test_read_ignores_orphaned_file_but_fails_on_corrupt_shard(
    spark, written, tokenizer_file
):
    # Simulate a partial file left by a failed task attempt, then a bit flip in a valid shard.
    shard = min((written / "records").iterdir())
    (written / "records" / "000000-lost.u2").write_bytes(shard.read_bytes()[:30])
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_records(
            create_documents_df(spark, [(1, "again")]), str(written), tokenizer_file, 2
        )
    assert len(collect_records(read_token_records(spark, str(written)))) == 200
    content = bytearray(shard.read_bytes())
    content[-6] ^= 1
    shard.write_bytes(content)
    with pytest.raises(PythonException, match="CorruptRecord"):
        read_token_records(spark, str(written)).collect()


def test_empty_input_writes_no_records(spark, tmp_path, tokenizer_file):
    write_token_records(
        create_documents_df(spark, []), str(tmp_path), tokenizer_file, 2
    )
    assert (
        collect_records(read_token_records(spark, str(tmp_path)))
        == list(read_sequentially(spark, tmp_path))
        == []
    )


def test_report_matches_reference_encoder(spark, sample_tables, tokenizer_file):
    encode = load_reference_encoder(tokenizer_file)
    expected = []
    start = 0
    for doc in sorted(
        read_table_rows(sample_tables, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = [*encode(doc["text"]), 2]
        expected.append(
            (
                doc["doc_id"],
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    assert (
        sorted(queries.token_record_report(spark, sample_tables).collect()) == expected
    )
