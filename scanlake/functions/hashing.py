"""Seeded hash draws.

Random choices (splits, samplers, augmentation) are made from a hash of a
seed, a purpose and a row key, so they do not depend on partitioning, task
order or retries.  ``h`` is the integer of the first 13 hex digits of
``md5('<seed>:<purpose>:<key>')`` and ``u = h / 2**52`` lies in [0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_52 = float(2 ** 52)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(purpose: str, *keys, seed: int = 42) -> Column:
    parts = [F.lit(f"{seed}:{purpose}:")]
    for i, k in enumerate(keys):
        if i:
            parts.append(F.lit(":"))
        parts.append(_col(k).cast("string"))
    return F.concat(*parts)


def h(purpose: str, *keys, seed: int = 42) -> Column:
    """Seeded 52-bit integer hash of the keys."""
    return F.conv(F.substring(F.md5(hash_key(purpose, *keys, seed=seed)), 1, 13), 16, 10).cast("bigint")


def u(purpose: str, *keys, seed: int = 42) -> Column:
    """Seeded uniform number in [0, 1) of the keys."""
    return h(purpose, *keys, seed=seed) / F.lit(TWO_52)


def u_sql(purpose: str, key_sql: str, seed: int = 42) -> str:
    """The same draw as DuckDB SQL text, for oracle queries."""
    return (f"(('0x' || substr(md5('{seed}:{purpose}:' || CAST({key_sql} AS VARCHAR)), 1, 13))::BIGINT"
            f" / 4503599627370496.0)")
