"""Vectorized helpers that represent the words, characters and hashes of a text batch as flat arrays."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = ord(" ")
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a deterministic pseudorandom permutation of the 64-bit integers."""
    values = values.astype(np.uint64) + _GOLDEN
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def hash_strings(strings: Iterable[bytes]) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each byte string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64)


def hash_ngrams(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each window of ``ngram_size`` entries along the first axis. The high bits are the best mixed."""
    num_ngrams = max(len(symbols) - ngram_size + 1, 0)
    hashes = symbols[:num_ngrams] * _GOLDEN
    for offset in range(1, ngram_size):
        hashes += symbols[offset : offset + num_ngrams]
        hashes *= _GOLDEN
    return hashes


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace into words and offsets. Text ``i`` has ``words[offsets[i]:offsets[i + 1]]``."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return pc.dictionary_encode(word_lists.values), word_lists.offsets.to_numpy()


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts with ``split_words`` and return the word hashes and offsets."""
    words, offsets = split_words(texts)
    return hash_strings(as_bytes(words.dictionary))[words.indices.to_numpy()], offsets


@cache
def _build_casefold_table(categories: str) -> np.ndarray:
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    allowed_codes = [
        code
        for code in range(len(table))
        if unicodedata.category(chr(code))[0] in categories
    ]
    table[allowed_codes] = allowed_codes
    return table


def _casefold(text: str, categories: str) -> tuple[np.ndarray, np.ndarray]:
    codes = _build_casefold_table(categories).take(
        np.frombuffer(f" {text.casefold()} ".encode("utf-32-le"), np.uint32)
    )
    keep_mask = codes != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[0] = True
    return codes, keep_mask


def casefold_code_points(text: str, categories: str) -> np.ndarray:
    """Return case-folded code points, collapsing each run outside the given Unicode categories to one space.

    The result starts and ends with a space.
    """
    codes, keep_mask = _casefold(text, categories)
    return codes[keep_mask]


def get_casefold_offsets(text: str, categories: str) -> np.ndarray:
    """Map each entry of ``casefold_code_points`` to its offset in ``text``. Several entries can share an offset."""
    folded_lengths = np.fromiter(map(len, map(str.casefold, f" {text} ")), np.int8)
    return np.repeat(np.arange(-1, len(text) + 1, dtype=np.int32), folded_lengths)[
        _casefold(text, categories)[1]
    ]


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    starts = find_run_starts(values)
    return values[starts], np.append(starts, len(values))[1:] - starts


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def as_bytes(strings: pa.Array) -> list[bytes | None]:
    """Convert a string or binary array to a list of byte strings, preserving nulls."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array whose entry ``i`` contains the bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(bounds, np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack(strings: pa.Array, dtype: type = np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary array. This is the inverse of ``pack``."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def as_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build a list array whose entry ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of the record batches as a tuple."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def iter_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches of at most ``batch_size`` rows."""
    rows = iter(rows)
    while batch_rows := list(islice(rows, batch_size)):
        yield pa.record_batch(list(zip(*batch_rows)), schema=schema)
