"""Product alerts for low stock and negative reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, min_by

from tillhouse.inventory.requests import RESTOCK_TYPES, is_applied, is_request_type
from tillhouse.operators.joins import lookup_join, filter_by_batch_keys
from tillhouse.operators.ranking import running_totals
from tillhouse.reports.reviews import NEGATIVE_SCORES
from tillhouse.schema import ALERT_TYPES, LONG, TIME
from tillhouse.sources.layouts import HashBucketLayout
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.store import Append, Store

LOW_STOCK, NEGATIVE_REVIEW = ALERT_TYPES
STOCK_ALERTS = "stock_alerts"
REVIEW_ALERTS = "review_alerts"

# Alert message templates.
INITIAL_LOW_STOCK_MESSAGE = "Initial stock %d is at or below safety level %d"
STOCK_DROP_MESSAGE = "Stock dropped to %d (safety: %d)"
REVIEW_MESSAGE = "Order %s received score %d"


def is_low_stock() -> Column:
    return col("stock_qty") <= col("safety_stock")


def drops_to_low_stock() -> Column:
    """Return whether a request line takes stock from above its safety level to at or below it."""
    return (col("old_stock") > col("safety_stock")) & (
        col("new_stock") <= col("safety_stock")
    )


def affects_alerts() -> Column:
    """Return whether a processed request line raises or can resolve an alert."""
    return is_applied() & (drops_to_low_stock() | is_request_type(*RESTOCK_TYPES))


def _build_low_stock_alerts(
    df: DataFrame,
    alert_no: Column,
    request_id: Column,
    message: Column,
    timestamp_col: str,
    *extra_cols: str,
) -> DataFrame:
    return df.select(
        "product_id",
        alert_no.cast(LONG).alias("alert_no"),
        lit(LOW_STOCK).alias("alert_type"),
        request_id.cast(LONG).alias("request_id"),
        message.alias("alert_msg"),
        col(timestamp_col).alias("created_at"),
        lit(False).alias("is_resolved"),
        lit(None).cast(TIME).alias("resolved_at"),
        *extra_cols,
    )


def build_initial_stock_alerts(stock: DataFrame) -> DataFrame:
    """Build the first alert for each product whose opening stock is at or below its safety level."""
    message = format_string(INITIAL_LOW_STOCK_MESSAGE, "stock_qty", "safety_stock")
    return _build_low_stock_alerts(
        stock.filter(is_low_stock()), lit(1), lit(None), message, "last_updated"
    )


def stock_alerts(lines: DataFrame, unresolved_alerts: DataFrame) -> DataFrame:
    """Return the existing ``unresolved_alerts`` plus those raised by the processed ``lines``, flagged with ``is_new``.

    The product's next restock resolves an alert, even if stock stays low. A running restock count turns that
    lookup into an equi-join. Alert numbers continue from the lines' ``alert_count``.
    """
    events = running_totals(
        lines.filter(affects_alerts()),
        "product_id",
        falls=drops_to_low_stock().cast(LONG),
        restocks=is_request_type(*RESTOCK_TYPES).cast(LONG),
    )
    alert_no = col("alert_count") + col("falls")
    message = format_string(STOCK_DROP_MESSAGE, "new_stock", "safety_stock")
    new_alerts = _build_low_stock_alerts(
        events.filter(drops_to_low_stock()),
        alert_no,
        col("request_id"),
        message,
        "requested_at",
        "restocks",
    )
    existing_alerts = unresolved_alerts.withColumns(
        {"restocks": lit(0).cast(LONG), "is_new": lit(False)}
    )
    open_alerts = existing_alerts.unionByName(
        new_alerts.withColumn("is_new", lit(True))
    )
    next_restock = events.filter(is_request_type(*RESTOCK_TYPES)).select(
        "product_id",
        (col("restocks") - 1).alias("restocks"),
        col("requested_at").alias("restocked_at"),
    )
    resolution_cols = {
        "is_resolved": col("restocked_at").isNotNull(),
        "resolved_at": col("restocked_at"),
    }
    alerts = lookup_join(
        open_alerts, next_restock, ["product_id", "restocks"], "left"
    ).withColumns(resolution_cols)
    return alerts.select(*unresolved_alerts.columns, "is_new")


def first_items(items: DataFrame) -> DataFrame:
    """Return the product of each order's first item, to which negative reviews are attributed."""
    return items.groupBy("order_id").agg(
        min_by("product_id", "order_item_id").alias("product_id")
    )


def review_alerts(reviews: DataFrame, first_order_items: DataFrame) -> DataFrame:
    """Build one alert per distinct one- or two-star review whose order appears in ``first_order_items``."""
    negative_reviews = (
        reviews.filter(col("review_score").isin(*NEGATIVE_SCORES))
        .select("review_id", "order_id", "review_score", "review_creation_date")
        .distinct()
    )
    return lookup_join(negative_reviews, first_order_items, "order_id").select(
        "review_id",
        "order_id",
        "product_id",
        lit(NEGATIVE_REVIEW).alias("alert_type"),
        format_string(REVIEW_MESSAGE, "order_id", "review_score").alias("alert_msg"),
        col("review_creation_date").alias("created_at"),
        lit(False).alias("is_resolved"),
    )


def build_all_review_alerts(shop: Shop) -> DataFrame:
    """Build alerts for all of the shop's negative reviews, aggregating only the items of the affected orders."""
    negative_reviews = shop["order_reviews"].filter(
        col("review_score").isin(*NEGATIVE_SCORES)
    )
    return review_alerts(
        negative_reviews,
        first_items(
            filter_by_batch_keys(shop["order_items"], negative_reviews, "order_id")
        ),
    )


def append_new_review_alerts(store: Store, alerts: DataFrame) -> Append:
    """Return an ``Append`` for the alerts that are not yet in the store."""
    return Append(
        REVIEW_ALERTS,
        store.unseen(alerts, REVIEW_ALERTS, ["review_id", "order_id"]),
        HashBucketLayout("review_id"),
    )


def negative_review_alerts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Store an alert for every negative review of an order with items, and return all stored review alerts."""
    shop = Shop.open(spark, source)
    store = Store.for_job(spark, output_dir, "review-alerts")
    store.publish(append_new_review_alerts(store, build_all_review_alerts(shop)))
    return store.read(REVIEW_ALERTS)
