"""Reproducible pseudo-random draws keyed by data, not by partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform_draw(key: Column, seed: str | Column) -> Column:
    """u(key, seed): the first eight hex digits of md5(seed + ':' + key), read as
    an unsigned 32-bit integer and divided by 2^32.  It lies in [0, 1) and is the
    same on every re-evaluation, replay and partitioning of the data."""
    seed_col = F.lit(seed) if isinstance(seed, str) else seed
    digest = F.md5(F.concat(seed_col, F.lit(":"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def hash_bucket(text: Column, buckets: int) -> Column:
    """Bucket of a string: first eight hex digits of its md5, modulo ``buckets``."""
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long"), F.lit(buckets))


def fast_uniform(*cols: Column) -> Column:
    """A cheaper keyed draw in [0, 1) from xxhash64, for sampling inside a job
    where no external oracle needs to reproduce the value."""
    h = F.xxhash64(*cols)
    return F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
