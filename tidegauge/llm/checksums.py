"""Vectorized CRC-32C for batches of byte strings.

A CRC is linear, and leading zeros do not change a zero-initialized register. Strings are therefore left-padded to a
multiple of the block size, and the CRCs of all blocks are computed in parallel. Each block's CRC is then advanced past
the remaining blocks of its string, and the results are combined with XOR.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np

from tidegauge.llm.batches import lengths_to_offsets

# The Castagnoli polynomial in reflected bit order.
_POLYNOMIAL = np.uint32(0x82F63B78)
# This prefix takes a register from zero to all ones, the standard initial value.
_PREAMBLE = bytes.fromhex("54641f64")
# A block contains 2**_BLOCK_LEVEL four-byte words.
_BLOCK_LEVEL = 5
_BLOCK_BYTES = 4 << _BLOCK_LEVEL


def crc32c(strings: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C checksum of each byte string."""
    padded = [
        bytes(-(len(_PREAMBLE) + len(string)) % _BLOCK_BYTES) + _PREAMBLE + string
        for string in strings
    ]
    block_offsets = lengths_to_offsets(list(map(len, padded))) // _BLOCK_BYTES
    registers = np.zeros(block_offsets[-1], np.uint32)
    for words in (
        np.frombuffer(b"".join(padded), "<u4").reshape(-1, 1 << _BLOCK_LEVEL).T
    ):
        registers = _advance_registers(registers ^ words, 0)
    remaining_blocks = (
        np.repeat(block_offsets[1:], np.diff(block_offsets))
        - np.arange(len(registers))
        - 1
    )
    for bit in range(int(remaining_blocks.max(initial=0)).bit_length()):
        indices = np.flatnonzero(remaining_blocks >> bit & 1)
        registers[indices] = _advance_registers(registers[indices], _BLOCK_LEVEL + bit)
    return ~np.bitwise_xor.reduceat(registers, block_offsets[:-1])


def _advance_registers(registers: np.ndarray, level: int) -> np.ndarray:
    """Return the CRC registers advanced by ``2**level`` zero words."""
    low_table, high_table = _tables(level)
    return low_table.take(registers & 0xFFFF) ^ high_table.take(registers >> 16)


@cache
def _tables(level: int) -> np.ndarray:
    """Precompute ``_advance_registers`` for every value of a register's low and high 16 bits."""
    if level:
        return _advance_registers(_tables(level - 1), level - 1)
    half_words = np.arange(1 << 16, dtype=np.uint32)
    registers = np.stack([half_words, half_words << 16])
    for _ in range(32):
        registers = registers >> 1 ^ (registers & 1) * _POLYNOMIAL
    return registers
