"""Streaming jobs for order status updates and reviews. Neither depends on arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillhouse.inventory.alerts import (
    REVIEW_ALERTS,
    append_new_review_alerts,
    first_items,
    review_alerts,
)
from tillhouse.loading.deliveries import init_working_copies, read_working_copy
from tillhouse.loading.order_updates import ORDERS, VERSIONS, build_merge_changes
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import filter_by_batch_keys
from tillhouse.reports.reviews import NEGATIVE_SCORES
from tillhouse.schema import CSV_RECORDS, LONG, ORDER_REVIEWS, SHOP_ORDERS
from tillhouse.sources.layouts import HashBucketLayout
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.store import Replace, Store, Upsert
from tillhouse.streaming.feed import Feed, BatchUpdate, Stream, refresh_lookup_table

STATUS_COUNTS = "order_status_counts"
# Each order's status with its source record, if any, and each order's first product. Both are bucketed by order_id.
STATUSES = "order_statuses"
FIRST_ITEMS = "first_order_items"


def _build_status_deltas(statuses: DataFrame, sign: int) -> DataFrame:
    from_stream = when(col("record_id").isNull(), 0).otherwise(sign)
    return statuses.select(
        "order_status", lit(sign).alias("order_count"), from_stream.alias("from_stream")
    )


def _sum_status_counts(*counts: DataFrame) -> Replace:
    agg_exprs = [F.sum(name).alias(name) for name in ("order_count", "from_stream")]
    return Replace(
        STATUS_COUNTS,
        union_all(counts)
        .groupBy("order_status")
        .agg(*agg_exprs)
        .filter(col("order_count") > 0),
    )


def _rebuild_status_counts_if_stale(shop: Shop, store: Store) -> None:
    """Recompute status counts from all orders, unless the stream was the last writer to the orders table."""
    if store.changed_in(STATUSES) >= store.changed_in(ORDERS) > 0:
        return
    statuses = read_working_copy(shop, store, SHOP_ORDERS).select(
        "order_id", "order_status"
    )
    if VERSIONS in store:
        statuses = statuses.join(
            store.read(VERSIONS).select("order_id", "record_id"), "order_id", "left"
        )
    else:
        statuses = statuses.withColumn("record_id", lit(None).cast(LONG))
    init_changes = init_working_copies(shop, store, [SHOP_ORDERS])
    store.publish(
        *init_changes,
        Replace(STATUSES, statuses, HashBucketLayout("order_id")),
        _sum_status_counts(_build_status_deltas(statuses, 1)),
    )


def _upsert_orders(store: Store, records: DataFrame) -> BatchUpdate:
    """Merge a batch of order records, incrementing the counts of new statuses and decrementing the old ones."""
    orders, versions, ignored = build_merge_changes(store, records)
    statuses = versions.rows.narrowed(["order_id", "order_status", "record_id"])
    new_statuses = statuses.read(store.spark)
    old_statuses = filter_by_batch_keys(
        store.read_for(STATUSES, new_statuses), new_statuses, "order_id"
    )
    counts_change = _sum_status_counts(
        store.read(STATUS_COUNTS),
        _build_status_deltas(new_statuses, 1),
        _build_status_deltas(old_statuses, -1),
    )
    return BatchUpdate(
        [
            orders,
            versions,
            ignored,
            Upsert(STATUSES, statuses, SHOP_ORDERS.key),
            counts_change,
        ]
    )


def _generate_review_alerts(store: Store, reviews: DataFrame) -> BatchUpdate:
    return BatchUpdate(
        [
            append_new_review_alerts(
                store, review_alerts(reviews, store.read_for(FIRST_ITEMS, reviews))
            )
        ]
    )


def stream_order_status_mix(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Upsert a stream of raw order records into a working copy of the orders table.

    Returns the order count per current status, and how many of those statuses were set by the stream.
    """
    shop = Shop.open(spark, source)
    store = Store.for_job(spark, output_dir, "order-statuses")
    _rebuild_status_counts_if_stale(shop, store)
    Stream(
        "order_records",
        CSV_RECORDS,
        "received_at",
        apply=partial(_upsert_orders, store),
        prepare=lambda records: records.filter(col("target_table") == ORDERS),
    ).run(shop, store, feed)
    return store.read(STATUS_COUNTS)


def stream_negative_review_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Generate an alert for each incoming negative review and return all alerts.

    Reviews are deduplicated against the alerts table, so late data is never dropped and no streaming state accumulates.
    """
    shop = Shop.open(spark, source)
    store = Store.for_job(spark, output_dir, "review-alerts")
    refresh_lookup_table(shop, store, FIRST_ITEMS, "order_items", first_items)
    Stream(
        "reviews",
        ORDER_REVIEWS,
        "review_creation_date",
        apply=partial(_generate_review_alerts, store),
        prepare=lambda reviews: reviews.filter(
            col("review_score").isin(*NEGATIVE_SCORES)
        ).drop("review_comment_title", "review_comment_message"),
    ).run(shop, store, feed)
    return store.read(REVIEW_ALERTS)
