"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.operators.frames import union_all
from tillhouse.session import materialize

TILE_ROWS = 1000

_ROUTE = "_route"


def _as_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``dimension`` with a plan that lets Spark split a hot key across tasks.

    Spark broadcasts the dimension if it is small enough. Otherwise adaptive query execution (AQE) splits skewed
    partitions, but only if both inputs come directly from a shuffle and nothing downstream relies on the join's
    partitioning: an aggregation on the join key, before or after, silently disables this. Adding a flag derived
    from the key to the join condition gives the join its own partitioning, so both conditions always hold.
    The flag is almost always false, so it adds very little to a compressed shuffle.
    """
    keys = _as_list(on)
    routing_flag = xxhash64(*[col(key).cast("string") for key in keys]) == 0
    joined = facts.withColumn(_ROUTE, routing_flag).join(
        dimension.withColumn(_ROUTE, routing_flag), [*keys, _ROUTE], how
    )
    return joined.drop(_ROUTE)


def flag_matches(facts: DataFrame, unique_keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether the row's key exists in ``unique_keys``.

    The join key consists of all columns of ``unique_keys``. Null keys never match.
    """
    joined = lookup_join(
        facts, unique_keys.withColumn(flag_col, lit(True)), unique_keys.columns, "left"
    )
    return joined.withColumn(flag_col, col(flag_col).isNotNull())


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows of ``table`` whose key occurs in ``batch``.

    A left outer or anti join can't broadcast its left side, so joining a small batch to a large history would shuffle
    the history every time. With this prefilter it is only scanned, provided the batch is small enough to broadcast.
    """
    keys = _as_list(on)
    return lookup_join(table, batch.select(*keys).distinct(), keys, "left_semi").select(
        *table.columns
    )


def filter_new_rows(
    batch: DataFrame, history: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``history``. ``batch`` is read twice."""
    keys = _as_list(on)
    existing_keys = filter_by_batch_keys(history.select(*keys), batch, keys).distinct()
    return lookup_join(batch, existing_keys, keys, "left_anti").select(*batch.columns)


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count before a fan-out, as AQE would coalesce partitions based on the small input."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], tile: int = TILE_ROWS
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed, salting hot keys to spread their output across tasks.

    AQE balances a join's input, not its output. Each side of a hot key is therefore split into salt buckets of
    about ``tile`` rows, and every combination of a left and a right bucket is joined independently.
    Both DataFrames are read twice.
    """
    keys = _as_list(on)
    sides = {"_left": left, "_right": right}
    tagged_keys = union_all(
        df.select(*keys, lit(side).alias("side")) for side, df in sides.items()
    )
    bucket_counts = [
        ceil(count_if(col("side") == side) / tile).alias(f"{side}_groups")
        for side in sides
    ]
    hot_keys = materialize(
        tagged_keys.groupBy(*keys)
        .agg(*bucket_counts)
        .filter(greatest("_left_groups", "_right_groups") > 1)
    )

    def add_salt(this_side: str, other_side: str) -> DataFrame:
        df = sides[this_side]
        n_buckets, n_other_buckets = (
            greatest(f"{side}_groups", lit(1)) for side in (this_side, other_side)
        )
        salted = (
            lookup_join(df, hot_keys, keys, "left")
            .withColumn(this_side, pmod(xxhash64(*df.columns), n_buckets))
            .withColumn(other_side, explode(sequence(lit(0), n_other_buckets - 1)))
        )
        return repartition_for_fanout(salted.select(*df.columns, *sides), *keys, *sides)

    return (
        add_salt("_left", "_right")
        .join(add_salt("_right", "_left"), [*keys, *sides])
        .drop(*sides)
    )
