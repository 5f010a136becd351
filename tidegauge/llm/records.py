"""Store token ids as length-delimited binary records, with an offset index for random access.

The output folder contains ``records/``, with one file per shard, and ``index/``, a Parquet table with one row per
record. The record layout is little-endian::

    uint64 length | uint32 masked CRC of the length | ids, `length` bytes | uint32 masked CRC of the ids

Ids take two bytes in ``*.u2`` files and four in ``*.u4`` files. The CRC is CRC-32C, masked so that data with embedded
checksums cannot pass validation by accident. This is the TFRecord framing.

Each task attempt writes a uniquely named file, and Spark commits the index rows of one attempt per shard. A lost
executor can therefore leave an orphaned file, but the index never references it.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tidegauge.llm.batches import (
    as_bytes,
    as_lists,
    lengths_to_offsets,
    pack,
    find_run_starts,
)
from tidegauge.llm.checksums import crc32c
from tidegauge.llm.columns import ROW_KEY, row_key_columns, sanitize_text
from tidegauge.llm.library_tokenizer import LibraryTokenizer
from tidegauge.llm.runtime import BATCH_BYTES, prepare_workers
from tidegauge.operators.frames import get_parallelism
from tidegauge.sources.folders import Location

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER_BYTES = _LENGTH.size + _CHECKSUM.size
_MASK_DELTA = np.uint32(0xA282EAD8)
_INDEX_SCHEMA = "doc_id long, shard int, file string, offset long, n_bytes long, start_in_shard long, n_tokens long"


class CorruptRecord(ValueError):
    """Raised when a record fails length or checksum validation."""


def compute_masked_checksums(contents: Sequence[bytes]) -> list[bytes]:
    """Return the CRC-32C of each byte string, rotated right by 15 bits and offset by a constant."""
    crcs = crc32c(contents)
    return list(map(_CHECKSUM.pack, ((crcs >> 15 | crcs << 17) + _MASK_DELTA).tolist()))


def encode_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Frame each payload as a record with a length prefix and checksums."""
    lengths = [_LENGTH.pack(len(payload)) for payload in payloads]
    return list(
        map(
            b"".join,
            zip(
                lengths,
                compute_masked_checksums(lengths),
                payloads,
                compute_masked_checksums(payloads),
            ),
        )
    )


def decode_records(records: Sequence[bytes]) -> list[bytes | None]:
    """Return each record's payload, or None if its length or either checksum is invalid."""
    payloads = [record[_HEADER_BYTES : -_CHECKSUM.size] for record in records]
    return [
        payload if expected == record else None
        for payload, expected, record in zip(
            payloads, encode_records(payloads), records
        )
    ]


def write_token_records(
    docs_df: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> None:
    """Write one record per row of ``docs_df`` (``doc_id``, ``text``): the full text's token ids, then ``end_id``.

    Records are sorted by ascending ``doc_id``, nulls first, with one shard per shuffle partition. Rows with the same
    id, including exact duplicates, each get a record and are ordered by text hash. Null or empty text produces only
    ``end_id``, an empty table produces an empty index, and other columns are ignored.

    Args:
        folder: Output folder, on a file system accessible to both Spark and PyArrow. Must not already contain an index.
        tokenizer_file: Path to a local JSON file in the ``tokenizers`` library format.
    """
    if not 0 <= end_id < 1 << 31:
        raise ValueError("end_id must be a 32-bit integer that is not negative")
    spark = docs_df.sparkSession
    prepare_workers(spark)
    target = Location(spark, folder)
    (target / "records").make_folder()
    tokenizer = spark.sparkContext.broadcast(LibraryTokenizer(tokenizer_file))
    write_shard = partial(
        _write_shard, folder=target.uri, tokenizer=tokenizer, end_id=end_id
    )
    partitioned_df = docs_df.select(
        *row_key_columns(), sanitize_text().alias("text")
    ).repartitionByRange(get_parallelism(spark), *ROW_KEY)
    partitioned_df.sortWithinPartitions(*ROW_KEY).mapInArrow(
        write_shard, _INDEX_SCHEMA
    ).write.parquet((target / "index").path)


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: Broadcast[LibraryTokenizer],
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    id_type = "u2" if max(end_id, tokenizer.value.largest_id) < 1 << 16 else "u4"
    file_name = f"{shard:06d}-{uuid.uuid4().hex}.{id_type}"
    file_system, path = FileSystem.from_uri(folder)
    bytes_written = tokens_written = 0
    with file_system.open_output_stream(f"{path}/records/{file_name}") as file:
        for batch in chain([first_batch], batches):
            ids = tokenizer.value.encode(batch["text"])
            n_tokens = ids.value_lengths().to_numpy().astype(np.int64) + 1
            terminated_ids = np.insert(
                ids.values.to_numpy(), ids.offsets.to_numpy()[1:], end_id
            ).astype(f"<{id_type}")
            token_offsets = lengths_to_offsets(n_tokens)
            records = encode_records(as_bytes(pack(terminated_ids, token_offsets)))
            file.write(b"".join(records))
            byte_offsets = lengths_to_offsets(list(map(len, records)))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard, np.int32),
                    "file": pa.repeat(file_name, len(batch)),
                    "offset": bytes_written + byte_offsets[:-1],
                    "n_bytes": np.diff(byte_offsets),
                    "start_in_shard": tokens_written + token_offsets[:-1],
                    "n_tokens": n_tokens,
                }
            )
            bytes_written, tokens_written = (
                bytes_written + byte_offsets[-1],
                tokens_written + token_offsets[-1],
            )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: ``doc_id``, ``file``, ``offset``, ``n_bytes``, ``n_tokens``, ``start`` (global token offset)."""
    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(
        (Location(spark, folder) / "index").path
    )
    running_total = F.sum("in_shard").over(Window.orderBy("shard"))
    shards_df = index_df.groupBy("shard").agg(F.sum("n_tokens").alias("in_shard"))
    shards_df = shards_df.select(
        "shard", (running_total - col("in_shard")).alias("before_shard")
    )
    return index_df.join(shards_df, "shard").selectExpr(
        "doc_id",
        "file",
        "offset",
        "n_bytes",
        "n_tokens",
        "before_shard + start_in_shard AS start",
    )


def read_token_records(
    spark: SparkSession, folder: str, seed: int | None = None, packed: bool = False
) -> DataFrame:
    """Read all indexed records as ``doc_id``, ``start`` and ``ids``. A corrupt record fails the job.

    Args:
        seed: If set, return records in a shuffled order determined only by this seed, instead of storage order.
        packed: If true, return the ids as packed little-endian 32-bit integers instead of an array.
    """
    prepare_workers(spark)
    sort_key = col("start") if seed is None else xxhash64(lit(seed), "start")
    index_df = (
        read_index(spark, folder)
        .repartitionByRange(get_parallelism(spark), sort_key)
        .sortWithinPartitions(sort_key)
    )
    read_records = partial(
        _read_records, folder=Location(spark, folder).uri, packed=packed
    )
    return index_df.mapInArrow(
        read_records,
        f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}",
    )


def _read_records(
    batches: Iterator[pa.RecordBatch], folder: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(folder)
    for batch in batches:
        splits = [
            *find_run_starts(np.cumsum(batch["n_bytes"].to_numpy()) // BATCH_BYTES),
            len(batch),
        ]
        for entries in (batch[start:end] for start, end in pairwise(splits)):
            sequences = _fetch_token_ids(file_system, f"{path}/records", entries)
            ids = np.concatenate(sequences).astype("<i4")
            offsets = lengths_to_offsets(list(map(len, sequences)))
            yield entries.select(["doc_id", "start"]).append_column(
                "ids", (pack if packed else as_lists)(ids, offsets)
            )


def _fetch_token_ids(
    file_system: FileSystem, folder: str, entries: pa.RecordBatch
) -> list[np.ndarray]:
    """Read the token ids for each index entry, opening each file once and coalescing reads of contiguous records."""
    files = entries["file"].dictionary_encode()
    file_ids = files.indices.to_numpy()
    offsets = entries["offset"].to_numpy()
    sizes = entries["n_bytes"].to_numpy()
    storage_order = np.lexsort((offsets, file_ids))
    records = [b""] * len(entries)
    for file_name, rows in zip(
        files.dictionary.to_pylist(),
        np.split(storage_order, find_run_starts(file_ids[storage_order])[1:]),
    ):
        with file_system.open_input_file(f"{folder}/{file_name}") as file:
            for contiguous_rows in np.split(
                rows,
                find_run_starts(offsets[rows] - lengths_to_offsets(sizes[rows])[:-1])[
                    1:
                ],
            ):
                base_offset = offsets[contiguous_rows[0]]
                content = file.read_at(sizes[contiguous_rows].sum(), base_offset)
                for row in contiguous_rows:
                    records[row] = content[
                        offsets[row]
                        - base_offset : offsets[row]
                        - base_offset
                        + sizes[row]
                    ]
    file_names = entries["file"].to_pylist()
    payloads = decode_records(records)
    if None in payloads:
        row = payloads.index(None)
        raise CorruptRecord(
            f"{file_names[row]} at {offsets[row]}: the length or a checksum does not fit"
        )
    return [
        np.frombuffer(payload, f"<{file_name[-2:]}")
        for file_name, payload in zip(file_names, payloads)
    ]
