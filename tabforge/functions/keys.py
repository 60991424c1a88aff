"""Seeded key hashes used for repeatable splits.

The hash of a key ``k`` under seed ``s`` is the integer value of the first
eight hex digits of ``md5("<s>:<k>")``.  It depends only on the key, so a
split made with it is the same for any partitioning or row order, and it
runs as a plain projection inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(key: Column | str, seed: int) -> Column:
    """32-bit unsigned hash of ``key`` as a bigint in [0, 2**32)."""
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), k.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_percent(key: Column | str, seed: int) -> Column:
    """The seeded hash modulo 100: a stable per-key draw in 0..99."""
    return F.pmod(seeded_hash(key, seed), F.lit(100))


def split_part(key: Column | str, seed: int, test_percent: int) -> Column:
    """'test' for keys whose draw is >= 100 - test_percent, else 'train'."""
    return F.when(hash_percent(key, seed) >= 100 - test_percent, F.lit("test")).otherwise(F.lit("train"))
