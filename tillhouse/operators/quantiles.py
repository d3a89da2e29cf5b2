"""Exact medians and ntiles over groups too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, floor, inline, lit, struct, when

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import number_rows


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, bin_width: float, name: str
) -> DataFrame:
    """Compute the median of non-null values per non-null ``keys``, averaging the middle two for an even count.

    Spark's built-in ``median`` collects all of a group's values in a single task. This finds the histogram bins
    that contain the middle positions, then sorts only the distinct values in those bins.
    """
    binned = df.filter(col(column).isNotNull()).select(
        *keys, column, floor(col(column) / bin_width).alias("bin")
    )
    group_window = Window.partitionBy(*keys)
    group_size = F.sum("rows").over(group_window)
    middle_bins = (
        binned.groupBy(*keys, "bin")
        .agg(count("*").alias("rows"))
        .withColumns(
            {
                "before": F.sum("rows").over(group_window.orderBy("bin")) - col("rows"),
                "lower": floor((group_size + 1) / 2),
                "upper": floor(group_size / 2) + 1,
            }
        )
        .filter(
            (col("before") < col("upper"))
            & (col("before") + col("rows") >= col("lower"))
        )
    )
    cumulative_count = col("before") + F.sum("count").over(
        Window.partitionBy(*keys, "bin").orderBy(column)
    )
    value_counts = (
        lookup_join(binned, middle_bins, [*keys, "bin"])
        .groupBy(*keys, "bin", "before", "lower", "upper", column)
        .count()
        .withColumn("reached", cumulative_count)
    )
    lower, upper = (
        F.min(when(col("reached") >= col(bound), col(column)))
        for bound in ("lower", "upper")
    )
    return value_counts.groupBy(*keys).agg(((lower + upper) / 2).alias(name))


def ntile_starts(n_rows: int, n_tiles: int) -> list[int]:
    """Return the 1-based start position of each tile after the first. Larger tiles come first."""
    tile_size, remainder = divmod(n_rows, n_tiles)
    starts = (tile * tile_size + min(tile, remainder) + 1 for tile in range(1, n_tiles))
    return [start for start in starts if start <= n_rows]


def add_ntiles(
    df: DataFrame, measures: Mapping[str, Column], tie_breaker: str, n_tiles: int
) -> DataFrame:
    """Add one column per measure that equals ``ntile(n_tiles)`` over ``(measure, tie_breaker)`` ascending.

    A single distributed sort of all measures finds the tile boundaries, and each row is then compared against
    them. ``df`` is read several times, so it should be materialized. Measures must not be null.
    """
    n_rows = df.count()
    if not n_rows:
        return df.withColumns({name: lit(1) for name in measures})
    sort_keys = [
        struct(lit(index).alias("measure"), measure.alias("value"))
        for index, measure in enumerate(measures.values())
    ]
    stacked = df.select(inline(array(*sort_keys)), col(tie_breaker).alias("tie"))
    tile_starts = [
        index * n_rows + start
        for index in range(len(measures))
        for start in ntile_starts(n_rows, n_tiles)
    ]
    numbered = number_rows(stacked, ["measure", "value", "tie"], "position")
    boundaries = numbered.filter(col("position").isin(tile_starts)).collect()

    def assign_tile(index: int, measure: Column) -> Column:
        boundary_checks = [
            (measure > row.value)
            | ((measure == row.value) & (col(tie_breaker) >= row.tie))
            for row in boundaries
            if row.measure == index
        ]
        return sum((check.cast("int") for check in boundary_checks), lit(1))

    return df.withColumns(
        {
            name: assign_tile(index, measure)
            for index, (name, measure) in enumerate(measures.items())
        }
    )
