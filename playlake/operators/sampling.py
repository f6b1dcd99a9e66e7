"""Repeatable record sampling.

A record is kept when a hash of its key and the seed, mapped to [0, 1), falls
below the fraction. The choice depends only on the key and the seed, not on
how the input is split, and a larger fraction keeps a superset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unit_hash(*cols: Column | str, seed: int = 0) -> Column:
    """A uniform value in [0, 1) from a 64-bit hash of the columns and seed."""
    h = F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols], F.lit(seed))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def sample_records(df: DataFrame, fraction: float = 0.2, seed: int = 0, key: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(unit_hash(*key, seed=seed) < F.lit(fraction))
