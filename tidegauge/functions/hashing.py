"""Hash-based assignment that, unlike ``rand``, is deterministic across task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, when, xxhash64

# Spark seeds XXH64 with 42 and uses the running hash as the seed for each subsequent argument. This value
# hashes to 0, so the next argument is hashed with the standard seed of 0.
_ZERO_HASH_PREIMAGE = -365884300664092260


def hash_bucket(id_col: Column | str, buckets: int) -> Column:
    """Return the unsigned XXH64 hash (seed 0) of an integer's little-endian bytes, modulo ``buckets``.

    This matches the hash other systems compute, so user bucket assignments are consistent across systems.
    """
    signed_hash = xxhash64(lit(_ZERO_HASH_PREIMAGE), id_col)
    unsigned_offset = when(signed_hash < 0, 2**64 % buckets).otherwise(0)
    return pmod(pmod(signed_hash, buckets) + unsigned_offset, buckets).cast("int")


def uniform_index(size: Column | int, *keys: Column | str) -> Column:
    """Return a pseudo-random integer from 0 to ``size - 1``, derived deterministically from ``keys``."""
    return pmod(xxhash64(*keys), size)
