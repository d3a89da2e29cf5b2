"""Conditional column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when


def first_matching_condition(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none matches."""
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])
