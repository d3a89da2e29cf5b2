"""64-bit hashes of long ids. Unlike id encoding they need no join, but they must be checked for collisions first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when, xxhash64


def fingerprint(column: str) -> Column:
    """Return the 64-bit hash of ``column``, preserving nulls."""
    return when(col(column).isNotNull(), xxhash64(column))


def fingerprints_are_unique(df: DataFrame, column: str) -> bool:
    """Return whether the ids are free of hash collisions, so that joins and counts on fingerprints are exact."""
    ids = df.select(column).distinct()
    return ids.groupBy(fingerprint(column)).count().filter(col("count") > 1).isEmpty()
