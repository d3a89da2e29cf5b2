"""Sales by category and product, and price versus freight comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    try_divide,
)

from tillhouse.functions.arithmetic import money_mean, money_sum
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_ranked
from tillhouse.operators.sampling import uniform_sample
from tillhouse.sources.shop import Shop, Source

# The categories and axis limits of the price and freight chart.
CHARTED_CATEGORIES = (
    "health_beauty",
    "watches_gifts",
    "bed_bath_table",
    "sports_leisure",
    "computers_accessories",
    "furniture_decor",
)
CHART_PRICE_LIMIT = 2000
CHART_FREIGHT_LIMIT = 200


def category_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders, items, revenue excluding freight and mean amounts per category, including the null category."""
    shop = Shop.open(spark, source).short("order_id", "product_id")
    return (
        lookup_join(shop.items, shop.catalog, "product_id")
        .groupBy(col("category").alias("category_en"))
        .agg(
            count_distinct("order_id").alias("order_count"),
            count("*").alias("item_count"),
            money_sum("price").alias("total_revenue"),
            money_mean("price").alias("avg_price"),
            money_mean("freight_value").alias("avg_freight"),
        )
    )


def top_categories(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` non-null categories by revenue."""
    sales = category_sales(spark, source).filter(col("category_en").isNotNull())
    top_n = top_ranked(sales, limit, [desc("total_revenue"), "category_en"])
    return top_n.select(
        "category_en", "rank", "order_count", "item_count", "total_revenue", "avg_price"
    )


def top_products(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` catalog products by revenue.

    Distinct orders are counted only for the top products, to avoid shuffling every order ID.
    """
    shop = Shop.open(spark, source)
    sales = shop.items.groupBy("product_id").agg(
        money_sum("price").alias("total_revenue"),
        money_mean("price").alias("avg_price"),
    )
    top_n = top_ranked(
        sales.join(shop.catalog, "product_id"),
        limit,
        [desc("total_revenue"), "product_id"],
    )
    return (
        shop.items.join(broadcast(top_n), "product_id")
        .groupBy(*top_n.columns)
        .agg(count_distinct("order_id").alias("order_count"))
        .select(
            "product_id",
            "rank",
            "category",
            "order_count",
            "total_revenue",
            "avg_price",
        )
        .orderBy("rank")
    )


def freight_ratio_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return each category's freight-to-price ratio and the number of items whose freight exceeds their price."""
    shop = Shop.open(spark, source)
    product_totals = shop.items.groupBy("product_id").agg(
        count("*").alias("items"),
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"),
        count_if(col("freight_value") > col("price")).alias("dearer"),
    )
    return (
        product_totals.join(shop.catalog, "product_id", "left")
        .groupBy("category")
        .agg(
            F.sum("items").alias("item_count"),
            money_sum("price").alias("total_price"),
            money_sum("freight").alias("total_freight"),
            try_divide(
                F.sum("freight").cast("double"), F.sum("price").cast("double")
            ).alias("freight_ratio"),
            F.sum("dearer").alias("freight_above_price"),
        )
    )


def price_freight_sample(
    spark: SparkSession,
    source: Source,
    size: int = 3000,
    seed: int = 0,
    categories: Sequence[str] = CHARTED_CATEGORIES,
) -> DataFrame:
    """Return a uniform sample of items for plotting price against freight.

    Selects the items with the smallest seeded hashes, so the sample doesn't depend on row order or partitioning.
    """
    shop = Shop.open(spark, source)
    in_range = shop.items.filter(
        (col("price") < CHART_PRICE_LIMIT)
        & (col("freight_value") < CHART_FREIGHT_LIMIT)
    )
    candidates = lookup_join(
        in_range, shop.catalog.filter(col("category").isin(*categories)), "product_id"
    )
    key_columns = ["order_id", "order_item_id"]
    return uniform_sample(
        candidates.select(*key_columns, "price", "freight_value", "category"),
        key_columns,
        size,
        seed,
    )
