"""Order-level tables and order distributions by status, hour and payment type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    hour,
    lit,
    row_number,
    struct,
)

from tillhouse.functions.arithmetic import (
    money_mean,
    money_sum,
    coalesce_zero,
    percent_of_total,
    rounded_mean,
)
from tillhouse.functions.dates import shipping_days
from tillhouse.schema import MONEY_TOTAL
from tillhouse.sources.shop import Shop, Source


def order_totals(shop: Shop) -> DataFrame:
    """Aggregate items to one row per order: ``item_count``, ``price`` and ``amount``, which includes freight.

    Reports join orders to these totals instead of the raw items, so even a very large order is one row in the join.
    """
    return shop.items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        F.sum("price").alias("price"),
        F.sum(col("price") + col("freight_value")).alias("amount"),
    )


def order_full(
    spark: SparkSession, source: Source, repeat_per_review: bool = True
) -> DataFrame:
    """Build the wide order table: each order of a known customer, with its item totals and mean review score.

    By default, an order's amounts are counted once per review, to match the existing reports.
    Pass ``repeat_per_review=False`` to get the amounts actually charged.
    """
    source_shop = Shop.open(spark, source)
    id_columns = ("order_id", "customer_id")
    shop = source_shop.short(*id_columns)
    item_totals = shop.items.groupBy("order_id").agg(
        count_distinct("product_id").alias("products"),
        count_distinct("seller_id").alias("sellers"),
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"),
    )
    reviews = (
        shop.reviews()
        .groupBy("order_id")
        .agg(count("*").alias("reviews"), avg("review_score").alias("avg_review_score"))
    )
    keyed_orders = source_shop.shorten(
        source_shop["shop_orders"].withColumn("ids", struct(*id_columns)), *id_columns
    )
    orders = (
        shop.with_customers(keyed_orders)
        .join(item_totals, "order_id", "left")
        .join(reviews, "order_id", "left")
    )
    multiplier = coalesce("reviews", lit(1)) if repeat_per_review else lit(1)
    return orders.select(
        "ids.order_id",
        "ids.customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        coalesce_zero("products").alias("product_count"),
        coalesce_zero("sellers").alias("seller_count"),
        (col("price") * multiplier).cast(MONEY_TOTAL).alias("total_price"),
        (col("freight") * multiplier).cast(MONEY_TOTAL).alias("total_freight"),
        ((col("price") + col("freight")) * multiplier)
        .cast(MONEY_TOTAL)
        .alias("total_amount"),
        "avg_review_score",
    )


def order_days_and_total(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's shipping days and its total including freight (0 if it has no items).

    Also registers both as SQL functions in the session; see ``register_order_functions``.
    """
    shop = Shop.open(spark, source)
    order_metrics = (
        shop["shop_orders"]
        .join(order_totals(shop), "order_id", "left")
        .select(
            "order_id",
            shipping_days().alias("shipping_days"),
            coalesce_zero("amount").cast("decimal(12,2)").alias("order_total"),
        )
    )
    register_order_functions(order_metrics)
    return order_metrics


def register_order_functions(order_metrics: DataFrame) -> None:
    """Register ``shipping_days(order_id)`` and ``order_total(order_id)`` as temporary SQL functions.

    Using SQL functions instead of Python UDFs lets Spark plan a call as one join rather than a per-row lookup.
    """
    order_metrics.createOrReplaceTempView("order_days_and_total")
    order_metrics.sparkSession.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION shipping_days(wanted_order STRING) RETURNS INT
        RETURN (SELECT max(o.shipping_days) FROM order_days_and_total o WHERE o.order_id = wanted_order)
    """)
    order_metrics.sparkSession.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION order_total(wanted_order STRING) RETURNS DECIMAL(12,2)
        RETURN coalesce((SELECT max(o.order_total) FROM order_days_and_total o WHERE o.order_id = wanted_order), 0)
    """)


def order_status_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and percentage of orders per status, including unknown and null statuses."""
    counts = (
        Shop.open(spark, source)["shop_orders"]
        .groupBy("order_status")
        .agg(count("*").alias("order_count"))
    )
    return counts.withColumn("pct", percent_of_total("order_count")).orderBy(
        desc("order_count"), "order_status"
    )


def hourly_order_pattern(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per hour of day and flag the peak hour, breaking ties by the earliest hour."""
    orders = Shop.open(spark, source)["shop_orders"]
    hourly_counts = orders.groupBy(
        hour("order_purchase_timestamp").alias("hour_of_day")
    ).agg(count("*").alias("order_count"))
    rank = row_number().over(Window.orderBy(desc("order_count"), "hour_of_day"))
    return hourly_counts.withColumn("is_peak", rank == 1).orderBy("hour_of_day")


def payment_preferences(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders, value, installments and shares per payment type. An order counts under each type it uses."""
    payments = (
        Shop.open(spark, source)["order_payments"]
        .fillna({"payment_installments": 1})
        .filter((col("payment_value") >= 0) & (col("payment_installments") >= 1))
    )
    totals_by_type = payments.groupBy("payment_type").agg(
        count_distinct("order_id").alias("order_count"),
        money_sum("payment_value").alias("total_payment"),
        money_mean("payment_value").alias("avg_payment"),
        rounded_mean("payment_installments", 1).alias("avg_installments"),
    )
    share_columns = {
        "order_share_pct": percent_of_total("order_count", 1),
        "value_share_pct": percent_of_total("total_payment", 1),
    }
    return totals_by_type.withColumns(share_columns).orderBy(
        desc("total_payment"), "payment_type"
    )
