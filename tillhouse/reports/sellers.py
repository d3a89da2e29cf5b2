"""Sellers per product and seller performance metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct

from tillhouse.functions.arithmetic import money_sum, coalesce_zero
from tillhouse.operators.joins import lookup_join
from tillhouse.reports.reviews import order_review_totals
from tillhouse.sources.shop import Shop, Source


def sellers_per_product(spark: SparkSession, source: Source) -> DataFrame:
    """Return the seller count, price range and top seller by units for each product sold."""
    product_seller_stats = (
        Shop.open(spark, source)
        .items.groupBy("product_id", "seller_id")
        .agg(
            count("*").alias("sold"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
        )
    )
    return product_seller_stats.groupBy("product_id").agg(
        count("*").alias("seller_count"),
        F.sum("sold").alias("units"),
        F.min("lowest").alias("min_price"),
        F.max("highest").alias("max_price"),
        min_by("seller_id", struct(-col("sold"), "seller_id")).alias("top_seller_id"),
        F.max("sold").alias("top_seller_units"),
    )


def seller_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return each seller's delivered sales, missed shipping deadlines and review scores.

    A review counts once for each seller in its order, regardless of how many items they supplied.
    """
    shop = Shop.open(spark, source)
    orders = shop.delivered_orders.join(order_review_totals(shop), "order_id", "left")
    seller_orders = (
        lookup_join(shop.items, orders, "order_id")
        .groupBy("seller_id", "order_id", "reviews", "stars", "negative")
        .agg(
            count("*").alias("units"),
            F.sum("price").alias("price"),
            count_if(
                col("order_delivered_carrier_date") > col("shipping_limit_date")
            ).alias("late"),
        )
    )
    seller_totals = seller_orders.groupBy("seller_id").agg(
        count("*").alias("order_count"),
        F.sum("units").alias("units"),
        money_sum("price").alias("revenue"),
        F.sum("late").alias("late_units"),
        F.sum("reviews").alias("review_count"),
        F.sum("negative").alias("negative_reviews"),
        (F.sum("stars") / F.sum("reviews")).alias("avg_score"),
    )
    metric_columns = [
        "order_count",
        "units",
        "revenue",
        "late_units",
        "review_count",
        "negative_reviews",
    ]
    return (
        shop["sellers"]
        .join(seller_totals, "seller_id", "left")
        .select(
            "seller_id",
            "seller_state",
            *[coalesce_zero(name).alias(name) for name in metric_columns],
            "avg_score",
        )
    )
