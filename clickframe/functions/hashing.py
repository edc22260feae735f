"""Deterministic hashing for bucket assignments that are stable across runs, engines and file layouts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickframe.functions.sql import literal

# The arithmetic fold of a row is (id * multiplier + offset) mod the number of folds.
FOLD_MULTIPLIER = 104729
FOLD_OFFSET = 42


def md5_bucket(value: str, buckets: int) -> str:
    """Hash the value as a string with MD5 and return the first eight hex digits modulo `buckets`."""
    prefix = f"substr(md5(CAST({value} AS STRING)), 1, 8)"
    return f"CAST(CAST(conv({prefix}, 16, 10) AS BIGINT) % {buckets} AS INT)"


def arithmetic_fold(row_id: str, folds: int) -> str:
    """Assign a fold using overflow-safe modular arithmetic. Non-integer ids are hashed."""
    remainder = f"coalesce(pmod(try_cast({row_id} AS BIGINT), {folds}), {md5_bucket(row_id, folds)})"
    return f"CAST(({remainder} * {FOLD_MULTIPLIER} + {FOLD_OFFSET}) % {folds} AS INT)"


def seeded_hash(seed: int, salt: str) -> str:
    """Hash `id` to a pseudo-random 64-bit integer. Different salts give independent values."""
    return f"xxhash64({literal(f'{salt}:{seed}')}, id)"


def seeded_uniform(seed: int, salt: str) -> str:
    """Scale `seeded_hash` to a uniform value in [0, 1)."""
    return f"(shiftrightunsigned({seeded_hash(seed, salt)}, 11) / {literal(2.0**53)})"


def blake2b_buckets(values: Iterable[object], buckets: int) -> np.ndarray:
    """Hash each value as a string and return its big-endian 8-byte BLAKE2b digest modulo `buckets`."""
    digests = b"".join(
        hashlib.blake2b(str(v).encode(), digest_size=8).digest() for v in values
    )
    return (np.frombuffer(digests, ">u8") % buckets).astype(np.int32)


def blake2b_bucket(column: str, buckets: int) -> Column:
    """Apply `blake2b_buckets` to a column with an Arrow UDF, since Spark has no built-in BLAKE2b."""

    def bucket(values: pa.Array) -> pa.Array:
        return pa.array(blake2b_buckets(values.to_pylist(), buckets))

    return F.arrow_udf(bucket, "int")(column)
