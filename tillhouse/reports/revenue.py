"""Revenue of delivered orders by month, state and city."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    min_by,
    row_number,
    struct,
)

from tillhouse.functions.arithmetic import money_mean, money_sum, rounded_ratio
from tillhouse.functions.dates import format_year_month
from tillhouse.functions.text import normalize_text
from tillhouse.reports.orders import order_full, order_totals
from tillhouse.schema import MONEY_TOTAL, PURCHASED
from tillhouse.sources.shop import Shop, Source


def delivered_sales(shop: Shop) -> DataFrame:
    """Join delivered orders to their totals, dropping orders without items."""
    return shop.delivered_orders.join(order_totals(shop), "order_id")


def delivered_amounts(shop: Shop) -> DataFrame:
    """Return delivered orders from the wide order table, with the columns the sales trend and state ranking use."""
    orders = order_full(shop.spark, shop.short("order_id", "customer_id"))
    delivered = orders.filter(col("order_status") == "delivered")
    return delivered.select(
        format_year_month(PURCHASED).alias("month"),
        "customer_id",
        "customer_state",
        "total_amount",
    )


def monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Sum revenue including freight per purchase month. For historical reasons, ``avg_order_value`` is per item."""
    sales = delivered_sales(Shop.open(spark, source).short("order_id", "customer_id"))
    return (
        sales.groupBy(format_year_month(PURCHASED).alias("month"))
        .agg(
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("unique_customers"),
            money_sum("amount").alias("total_revenue"),
            rounded_ratio(F.sum("amount"), F.sum("item_count"), 2)
            .cast(MONEY_TOTAL)
            .alias("avg_order_value"),
        )
        .orderBy("month")
    )


def monthly_sales_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate delivered orders, customers and revenue per purchase month from the wide order table."""
    orders = Shop.open(spark, source).shared(delivered_amounts)
    return (
        orders.groupBy("month")
        .agg(
            count("*").alias("total_orders"),
            count_distinct("customer_id").alias("unique_customers"),
            money_sum("total_amount").alias("total_revenue"),
        )
        .orderBy("month")
    )


def state_sales_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all customer states by delivered revenue from the wide order table."""
    orders = Shop.open(spark, source).shared(delivered_amounts)
    state_totals = orders.groupBy(col("customer_state").alias("state")).agg(
        count("*").alias("order_count"),
        money_sum("total_amount").alias("total_revenue"),
        money_mean("total_amount").alias("avg_order_value"),
    )
    rank = row_number().over(
        Window.orderBy(desc_nulls_last("total_revenue"), asc_nulls_first("state"))
    )
    return state_totals.select(
        "state", rank.alias("rank"), "order_count", "total_revenue", "avg_order_value"
    )


def top_states(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` states by delivered revenue."""
    return state_sales_ranking(spark, source).filter(col("rank") <= limit)


def state_monthly_revenue(
    spark: SparkSession,
    source: Source,
    state: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Aggregate delivered orders and revenue per customer state and month, optionally for one ``state`` or ``year``."""
    shop = Shop.open(spark, source)
    if year is not None:
        orders = shop.between(
            "shop_orders", PURCHASED, datetime(year, 1, 1), datetime(year + 1, 1, 1)
        )
        shop = shop.with_tables(shop_orders=orders)
    sales = shop.with_customers(delivered_sales(shop)).filter(
        col("customer_state").isNotNull()
    )
    if state is not None:
        sales = sales.filter(col("customer_state") == state)
    return (
        sales.groupBy(
            col("customer_state").alias("state"),
            format_year_month(PURCHASED).alias("month"),
            F.year(PURCHASED).alias("purchase_year"),
        )
        .agg(
            count("*").alias("order_count"), money_sum("amount").alias("total_revenue")
        )
        .orderBy("state", "month")
    )


def city_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate delivered orders and revenue per city, ignoring case and accents in city names.

    ``city`` is the spelling with the most orders.
    """
    shop = Shop.open(spark, source)
    sales_by_spelling = (
        shop.with_customers(delivered_sales(shop))
        .dropna(subset=["customer_state", "customer_city"])
        .groupBy(
            col("customer_state").alias("state"), col("customer_city").alias("city")
        )
        .agg(count("*").alias("orders"), F.sum("amount").alias("amount"))
        .withColumn("city_key", normalize_text("city"))
    )
    return sales_by_spelling.groupBy("state", "city_key").agg(
        min_by("city", struct(-col("orders"), "city")).alias("city"),
        count("*").alias("spelling_count"),
        F.sum("orders").alias("order_count"),
        money_sum("amount").alias("total_revenue"),
    )
