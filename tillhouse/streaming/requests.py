"""Streaming jobs that clean stock requests and aggregate demand, upstream of stock updates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date

from tillhouse.functions.arithmetic import money_sum
from tillhouse.functions.dates import days, moment
from tillhouse.inventory.requests import ORDER, is_request_type
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.schema import STOCK_REQUESTS
from tillhouse.sources.shop import Shop, Source, has_valid_amounts
from tillhouse.sources.store import Append, Replace, Store
from tillhouse.streaming.feed import Feed, BatchUpdate, Stream

# A request that takes longer than this to arrive is late.
GRACE_DAYS = 1

CLEAN = "clean_requests"
LATE = "late_requests"
INTAKE = "request_intake"
DEMAND = "daily_order_demand"
COUNTED = "counted_order_requests"


def is_late() -> Column:
    return col("received_at") > col("requested_at") + days(GRACE_DAYS)


def _update_totals(
    store: Store, table: str, group_cols: list[str], df: DataFrame, *agg_exprs: Column
) -> Replace:
    """Merge ``df`` into a small table of running totals."""
    existing_totals = [store.read(table)] if table in store else []
    return Replace(
        table, union_all([df, *existing_totals]).groupBy(*group_cols).agg(*agg_exprs)
    )


def _deduplicate_requests(store: Store, batch: DataFrame, *tables: str) -> DataFrame:
    """Return the batch's distinct requests that are not already stored in any of ``tables``.

    Duplicates share the original's arrival time, so only files within the batch's time range are read.
    """
    stored_dfs = [store.read(table) for table in tables if table in store]
    if not stored_dfs:
        return batch.distinct()
    time_range = batch.agg(
        F.min("received_at").cast("string"), F.max("received_at").cast("string")
    ).first()
    existing_requests = union_all(stored_dfs).filter(
        col("received_at").between(*map(moment, time_range))
    )
    return batch.distinct().join(existing_requests, "request_id", "left_anti")


def _ingest_batch(store: Store, batch: DataFrame) -> BatchUpdate:
    late, on_time = store.write_split(
        "requests", _deduplicate_requests(store, batch, CLEAN, LATE), is_late()
    )

    group_cols = ["received_date", "request_type"]
    count_cols = ("rows_read", "repeats", "late", "passed")

    def build_count_deltas(df: DataFrame, **increments: int) -> DataFrame:
        dated_df = df.withColumn("received_date", to_date("received_at"))
        return dated_df.select(
            *group_cols,
            *[lit(increments.get(name, 0)).alias(name) for name in count_cols],
        )

    # Count every row as a duplicate, then subtract one for each new request.
    deltas = [
        build_count_deltas(batch, rows_read=1, repeats=1),
        build_count_deltas(late.read(store.spark), repeats=-1, late=1),
        build_count_deltas(on_time.read(store.spark), repeats=-1, passed=1),
    ]
    intake_change = _update_totals(
        store,
        INTAKE,
        group_cols,
        union_all(deltas),
        *[F.sum(name).alias(name) for name in count_cols],
    )
    return BatchUpdate([Append(CLEAN, on_time), Append(LATE, late), intake_change])


def stream_request_intake(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Route requests to the clean or late table, dropping duplicates no matter how far apart they arrive.

    Returns total, duplicate, late and on-time row counts per arrival date and request type.
    """
    store = Store.for_job(spark, output_dir, "request-intake")
    Stream("intake", STOCK_REQUESTS, "received_at", partial(_ingest_batch, store)).run(
        Shop.open(spark, source), store, feed
    )
    return store.read(INTAKE)


def _filter_valid_on_time_orders(requests: DataFrame) -> DataFrame:
    """Return order requests that have valid amounts and arrived on time."""
    return requests.filter(
        is_request_type(ORDER) & has_valid_amounts() & ~is_late()
    ).select(
        "request_id",
        "received_at",
        "product_id",
        to_date("requested_at").alias("request_date"),
        (col("price") + col("freight_value")).alias("amount"),
    )


def _update_demand(shop: Shop, store: Store, batch: DataFrame) -> BatchUpdate:
    staged_orders = store.write(COUNTED, _deduplicate_requests(store, batch, COUNTED))
    orders = staged_orders.read(store.spark)
    product_demand = orders.groupBy("request_date", "product_id").agg(
        count("*").alias("order_requests"), F.sum("amount").alias("requested_amount")
    )
    enriched_demand = lookup_join(
        product_demand, shop.catalog, "product_id", "left"
    ).drop("product_id")
    agg_exprs = F.sum("order_requests").alias("order_requests"), money_sum(
        "requested_amount"
    ).alias("requested_amount")
    return BatchUpdate(
        [
            Append(COUNTED, staged_orders),
            _update_totals(
                store, DEMAND, ["request_date", "category"], enriched_demand, *agg_exprs
            ),
        ]
    )


def stream_daily_order_demand(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Maintain the count and value of on-time order requests per day and category, whether or not they can be fulfilled.

    Deduplication uses a stored table rather than a watermark, so files may arrive in any order.
    """
    shop = Shop.open(spark, source)
    store = Store.for_job(spark, output_dir, "order-demand")
    stream = Stream(
        "demand",
        STOCK_REQUESTS,
        "received_at",
        partial(_update_demand, shop, store),
        _filter_valid_on_time_orders,
    )
    stream.run(shop, store, feed)
    return store.read(DEMAND)
