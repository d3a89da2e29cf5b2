"""Load the source tables from well-formed CSV files and profile their columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, length, lit, struct, when
from pyspark.sql.types import DecimalType

from tillhouse.functions.arithmetic import coalesce_zero
from tillhouse.operators.frames import create_local_df, union_all
from tillhouse.quality.rules import trimmed
from tillhouse.schema import DEGREES, INT, MONEY, SOURCE_TABLES, TEXT, TableSpec
from tillhouse.session import run_in_parallel
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.store import Replace, Store

# DecimalType(18, 8) represents all of these types losslessly and takes no extra space in a row.
_PROFILE_TYPES = dict.fromkeys([INT, MONEY, DEGREES], DecimalType(18, 8))


def _profile_cells(cells: DataFrame) -> DataFrame:
    """Compute profile metrics per ``column_no`` from unpivoted cells that share one ``value`` type."""
    char_count = length("value") if cells.schema["value"].dataType == TEXT else lit(0)
    return (
        cells.groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("value").isNull(), col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
            F.sum(char_count * col("count")).alias("total_chars"),
        )
    )


def column_profile(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null, distinct and (for text) character counts per column, to verify that a copy is complete.

    String, timestamp and numeric columns are scanned in one pass per type, so no value needs a cast to string and no
    task holds the distinct values of entire rows.
    """
    column_metadata = []
    cells_by_type = defaultdict(list)
    for name, df in tables.items():
        structs_by_type = defaultdict(list)
        for field in df.schema:
            data_type = _PROFILE_TYPES.get(field.dataType, field.dataType)
            cell = struct(
                lit(len(column_metadata)).alias("column_no"),
                col(field.name).cast(data_type).alias("value"),
            )
            structs_by_type[data_type].append(cell)
            column_metadata.append(
                (len(column_metadata), name, field.name, field.dataType == TEXT)
            )
        for data_type, structs in structs_by_type.items():
            cells_by_type[data_type].append(df.select(inline(array(*structs))))
    metrics = union_all(
        _profile_cells(union_all(parts)) for parts in cells_by_type.values()
    )
    columns = create_local_df(
        spark,
        column_metadata,
        "column_no int, table_name string, column_name string, is_text boolean",
    )
    return columns.join(metrics, "column_no", "left").select(
        "table_name",
        "column_name",
        *[
            coalesce_zero(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ],
        when(col("is_text"), coalesce_zero("total_chars")).alias("total_chars"),
    )


def load_csv_folders(
    spark: SparkSession, source: str | Mapping[str, str], output_dir: str | None = None
) -> DataFrame:
    """Publish the nine source tables from CSV, and return their ``column_profile``.

    ``source`` contains one subfolder per table, or maps each table to its file or folder. Rows are never quarantined:
    malformed quoting or an unparseable value fails the load, so use ``receive_csv_files`` for malformed files. The
    published store can be used as the source of ``warehouse_build``.
    """
    paths = (
        source
        if isinstance(source, Mapping)
        else {table.name: f"{source}/{table.name}" for table in SOURCE_TABLES}
    )
    store = Store.for_job(spark, output_dir, "csv-tables")

    def stage_table(table: TableSpec) -> Replace:
        return store.written(
            Replace(
                table.name, trimmed(read_csv(spark, paths[table.name], table), table)
            )
        )

    # Start the slowest loads first: the last tables are the largest, and reviews need multiline parsing.
    store.publish(*run_in_parallel(spark, stage_table, reversed(SOURCE_TABLES)))
    return column_profile(
        spark, {table.name: store.read(table.name) for table in SOURCE_TABLES}
    )
