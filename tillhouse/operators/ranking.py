"""Ranks and running totals that never process a whole table, or a whole key, in a single task.

A plain window sorts each key, or the entire table, in a single task. Here the rows are range-partitioned on the
full sort order instead, which splits even a hot key into evenly sized *slices*. Each slice is processed
independently, and offsets from earlier slices are carried forward through a table with one row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tillhouse.functions.arithmetic import coalesce_zero
from tillhouse.session import checkpoint_dataframe

SLICE = "slice_no"
POSITION = "slice_position"

Order = Sequence[Column | str]


def top_ranked(df: DataFrame, limit: int, order: Order) -> DataFrame:
    """Return the top ``limit`` rows with their ``rank``. Each partition emits at most ``limit`` rows."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn("rank", row_number().over(Window.orderBy(*order)))
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], limit: int, order: Order, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``limit`` rows per key, with their row number in ``rank_col``.

    Spark pushes down the row number filter and limits each key before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= limit)


def sort_into_slices(df: DataFrame, order: Order) -> DataFrame:
    """Sort ``df`` into consecutive slices, one per partition, and add ``SLICE`` and ``POSITION``.

    ``order`` must have no ties. ``POSITION`` increases with it and is consecutive within a slice. Partition
    boundaries are sampled, so the result is checkpointed to keep them stable across later passes.
    """
    slice_cols = {SLICE: spark_partition_id(), POSITION: monotonically_increasing_id()}
    return checkpoint_dataframe(df.orderBy(*order).withColumns(slice_cols))


def number_rows(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Add a global, 1-based row number by ``order`` as ``output_col``."""
    sliced_df = sort_into_slices(df, order)
    slice_stats = sliced_df.groupBy(SLICE).agg(
        count("*").alias("rows"), F.min(POSITION).alias("first")
    )
    rows_before = F.sum("rows").over(Window.orderBy(SLICE)) - col("rows")
    slice_offsets = slice_stats.select(
        SLICE, (rows_before - col("first") + 1).alias("_shift")
    )
    joined = sliced_df.join(broadcast(slice_offsets), SLICE)
    return joined.select(*df.columns, (col(POSITION) + col("_shift")).alias(output_col))


def running_totals(sliced_df: DataFrame, key: str, **amounts: Column) -> DataFrame:
    """Add each amount's running total per ``key``, including the current row.

    ``sliced_df`` must hold rows from a single ``sort_into_slices`` result, sorted by ``key`` first. Only a slice's
    first key can continue from an earlier slice, so the broadcast table has at most one row per slice.
    """
    earlier_slices = (
        Window.partitionBy(key)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_totals = (
        sliced_df.groupBy(key, SLICE)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            key,
            SLICE,
            *[
                F.sum(name).over(earlier_slices).alias(f"_carried_{name}")
                for name in amounts
            ],
        )
        .dropna(how="all", subset=[f"_carried_{name}" for name in amounts])
    )
    running_window = (
        Window.partitionBy(key, SLICE)
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: coalesce_zero(F.sum(amount).over(running_window))
        + coalesce_zero(f"_carried_{name}")
        for name, amount in amounts.items()
    }
    joined = sliced_df.join(broadcast(carried_totals), [key, SLICE], "left")
    return joined.withColumns(totals).select(*sliced_df.columns, *amounts)
