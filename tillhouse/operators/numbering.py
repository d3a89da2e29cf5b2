"""Integer surrogate keys for jobs that would otherwise shuffle long ids at every step."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize

_NUMBER, _SWAPPED = "_number", "_swapped"


def _map_column(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    joined = lookup_join(df, mapping_df.toDF(column, _SWAPPED), column, "left")
    return joined.withColumn(column, col(_SWAPPED)).select(*df.columns)


@dataclass(frozen=True)
class IdEncoder:
    """Maps the ids in column ``key`` to non-negative surrogate keys, with gaps. Null and unknown ids map to null."""

    key: str
    table: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str, in_order: bool = False) -> IdEncoder:
        """Build an encoder for the ids in ``df``. With ``in_order``, surrogate keys preserve the ids' sort order."""
        ids = df.select(key).dropna().distinct()
        ids = ids.orderBy(key) if in_order else ids
        return cls(
            key, materialize(ids.withColumn(_NUMBER, monotonically_increasing_id()))
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the ids with their surrogate keys."""
        return _map_column(df, self.key, self.table)

    def decode(self, df: DataFrame, column: str | None = None) -> DataFrame:
        """Replace the surrogate keys in ``column`` (``key`` by default) with the original ids."""
        return _map_column(df, column or self.key, self.table.select(_NUMBER, self.key))
