"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Keys = DataFrame | Iterable[str]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Arrow embeds them in the plan, so reads start no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def to_key_df(spark: SparkSession, keys: Keys, key_col: str) -> DataFrame:
    """Return a DataFrame with only ``key_col``, selected from a DataFrame or built from a few local strings."""
    if isinstance(keys, DataFrame):
        return keys.select(key_col)
    return create_local_df(spark, [(value,) for value in keys], f"{key_col} string")
