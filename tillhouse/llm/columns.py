"""Column expressions and DataFrame helpers shared by the corpus operators. All execute entirely in the JVM."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_STRUCT_COLUMN = "_row"


def coalesce_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null text."""
    return regexp_count(coalesce_empty(text), lit(WORD_PATTERN)).cast("long")


def uniform(seed: int, *values: Column | str) -> Column:
    """Hash the arguments to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *values), 11) / float(1 << 53)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside lambdas, Spark would recompute it at each reference."""
    return transform(array(value), lambda x: func(x))[0]


def nested_literal(value: list | dict, schema: DataType | str) -> Column:
    """Build a nested literal from a value of bounded size. Spark parses it once, during query planning."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), schema)


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def pack_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack the input columns into one struct to avoid name collisions with the added ``temp_columns``."""
    row_struct = struct(*map(_quoted_column, df.columns)).alias(ROW_STRUCT_COLUMN)
    return df.select(
        row_struct, *[value.alias(name) for name, value in temp_columns.items()]
    )


def unpack_columns(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Restore the columns packed by ``pack_columns`` and append ``extra_columns``.

    An extra column with the same name as an original column replaces it in place.
    """
    new_columns = {name: value.alias(name) for name, value in extra_columns.items()}
    restored_columns = [
        new_columns.pop(name.lower(), col(ROW_STRUCT_COLUMN)[name].alias(name))
        for name in df.schema[ROW_STRUCT_COLUMN].dataType.names
    ]
    return df.select(*restored_columns, *new_columns.values())


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a bounded number of local rows, embedded in the query plan as a single literal."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(records, ArrayType(struct_type)))
    )
