"""Deterministic sampling with an exact sample size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, lit, log1p, shiftrightunsigned, xxhash64


def uniform_sample(
    df: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Return the ``size`` rows with the lowest seeded hash of ``keys``, regardless of row order or partitioning.

    A plain top-k would send ``size`` rows from every partition to a single task. Instead, a first pass counts the
    hashes in 44 log-scale buckets, and only the lowest buckets needed to fill the sample are sorted.
    """
    key_hash = shiftrightunsigned(xxhash64(lit(seed), *keys), 1)
    bucket = floor(log1p(key_hash))
    remaining = size
    for max_bucket, n_rows in sorted(df.groupBy(bucket).count().collect()):
        remaining -= n_rows
        if remaining <= 0:
            return df.filter(bucket <= max_bucket).orderBy(key_hash, *keys).limit(size)
    return df
