"""Lay out the large tables for data skipping on lookups by value or time range.

Each table is partitioned by month and sorted by its lookup column. Time filters prune partitions, and Parquet
min/max statistics skip the files, row groups and pages that cannot contain the value.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, when, xxhash64

from tillhouse.functions.dates import format_year_month
from tillhouse.inventory.book import LOG, has_stock_ledger
from tillhouse.inventory.history import stock_log
from tillhouse.operators.frames import create_local_df, union_all
from tillhouse.schema import PURCHASED, TEXT
from tillhouse.session import run_in_parallel
from tillhouse.sources.layouts import MonthPartitionLayout
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.store import Replace, Store

LAYOUTS = {
    "shop_orders": MonthPartitionLayout("order_status", PURCHASED),
    "order_items": MonthPartitionLayout("product_id", "shipping_limit_date"),
    "order_reviews": MonthPartitionLayout("review_score", "review_creation_date"),
    LOG: MonthPartitionLayout("product_id", "created_at"),
}
DIRECTORY = "lookup_directory"
READ_SHARES = "lookup_read_shares"


@dataclass(frozen=True)
class Lookups:
    """Lookup queries on the tables in ``LAYOUTS``. They work on any shop and skip data when it uses those layouts."""

    shop: Shop

    def rows(
        self,
        table: str,
        value: str | int | None = None,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Return the rows that match the lookup ``value``, if given, within the time range ``[start, end)``."""
        layout = LAYOUTS[table]
        if start or end:
            df = self.shop.between(
                table, layout.time, start or datetime.min, end or datetime.max
            )
        else:
            df = self.shop[table]
        lookup_value = lit(value).cast(df.schema[layout.value].dataType)
        return df if value is None else df.filter(col(layout.value) == lookup_value)

    def items_of(self, product_id: str, seller_id: str) -> DataFrame:
        """Return the order items for the given product and seller."""
        return self.rows("order_items", product_id).filter(
            col("seller_id") == seller_id
        )


def count_scanned_rows(query_df: DataFrame) -> int:
    """Execute a lookup query and return the number of rows Spark scanned. The query must not contain joins."""
    execution = query_df._jdf.queryExecution()
    execution.toRdd().count()
    return (
        execution.executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def _build_lookup_index(store: Store) -> DataFrame:
    entries_df = union_all(
        store.read(name)
        .select(lit(name), col(layout.value).cast(TEXT), layout.time)
        .toDF("table", "value", "time")
        for name, layout in LAYOUTS.items()
    )
    return (
        entries_df.groupBy("table", "value", format_year_month("time"))
        .agg(count("*"), F.min("time"), F.max("time"))
        .toDF("table_name", "lookup_value", "month", "row_count", "first_at", "last_at")
    )


def _measure_scan_ratios(store: Store, index_df: DataFrame) -> DataFrame:
    """Measure the fraction of rows scanned by each lookup type, using one arbitrary index entry per table."""
    lookups = Lookups(Shop(store.spark, tables=store))
    entry = struct("lookup_value", "month")
    entry_hash = when(
        col("lookup_value").isNotNull() & col("month").isNotNull(), xxhash64(entry)
    )
    samples_df = index_df.groupBy("table_name").agg(
        F.sum("row_count"), min_by(entry, entry_hash)
    )

    def measure_table(sample: Row) -> list[tuple]:
        name, total_rows, (value, month) = sample
        start = datetime.strptime(month, "%Y-%m")
        end = (
            (start + timedelta(days=31)).replace(day=1)
            if start < datetime(9999, 12, 1)
            else None
        )
        queries = {
            "value": lookups.rows(name, value),
            "month": lookups.rows(name, None, start, end),
            "value and month": lookups.rows(name, value, start, end),
        }
        if name == "order_items":
            queries["product and seller"] = lookups.items_of(
                value, queries["value and month"].first().seller_id
            )
        return [
            (name, lookup_by, value, month, count_scanned_rows(df) / total_rows)
            for lookup_by, df in queries.items()
        ]

    scan_ratios = [
        row
        for rows in run_in_parallel(
            store.spark, measure_table, samples_df.dropna().collect()
        )
        for row in rows
    ]
    schema = "table_name string, lookup_by string, lookup_value string, month string, share_read double"
    return create_local_df(store.spark, scan_ratios, schema)


def warehouse_layout(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Partition orders, items, reviews and the stock log for ``Lookups``, and return the index of values and months.

    All rows are written unchanged. The log comes from the stock ledger if there is one, and is otherwise derived by
    replaying all requests. The ``lookup_read_shares`` table records the fraction of rows each lookup type scanned.
    """
    shop = Shop.open(spark, source)
    store = Store.for_job(spark, output_dir, "layout")
    log_df = store.read(LOG) if has_stock_ledger(store) else stock_log(shop)
    store.publish(
        *[
            Replace(name, log_df if name == LOG else shop[name], layout)
            for name, layout in LAYOUTS.items()
        ]
    )
    index_part = store.write(DIRECTORY, _build_lookup_index(store))
    store.publish(
        Replace(DIRECTORY, index_part),
        Replace(READ_SHARES, _measure_scan_ratios(store, index_part.read(spark))),
    )
    return store.read(DIRECTORY)
