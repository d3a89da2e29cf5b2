"""Reports on current inventory: health, shortfalls and turnover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_distinct,
    desc,
    lit,
    try_divide,
    when,
)

from tillhouse.functions.arithmetic import (
    money_mean,
    money_sum,
    coalesce_zero,
    percent_of_total,
    rounded_ratio,
)
from tillhouse.inventory.alerts import is_low_stock
from tillhouse.operators.ranking import number_rows, top_ranked
from tillhouse.schema import LONG
from tillhouse.sources.shop import Shop, Source

# Exclusive upper bounds on turnover (units sold per unit in stock) for the slow and normal movement classes.
SLOW_TURNOVER = 0.1
NORMAL_TURNOVER = 0.5


def stock_status() -> Column:
    return (
        when(col("stock_qty") == 0, "Out of Stock")
        .when(is_low_stock(), "Low Stock")
        .when(col("stock_qty") <= 2 * col("safety_stock").cast(LONG), "Warning")
        .otherwise("Healthy")
        .alias("stock_status")
    )


def _stock_columns() -> list[Column | str]:
    surplus = col("stock_qty").cast(LONG) - col("safety_stock")
    return ["category", "stock_qty", "safety_stock", surplus.alias("surplus")]


def inventory_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product in inventory with its surplus over safety stock and its stock status."""
    shop = Shop.open(spark, source)
    stock = shop["inventory"].join(shop.catalog, "product_id", "left")
    return stock.select("product_id", *_stock_columns(), stock_status(), "last_updated")


def inventory_health_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and percentage of products in each stock status."""
    status_counts = (
        Shop.open(spark, source)["inventory"]
        .groupBy(stock_status())
        .agg(count("*").alias("product_count"))
    )
    return status_counts.withColumn("pct", percent_of_total("product_count")).orderBy(
        desc("product_count"), "stock_status"
    )


def low_stock_report(spark: SparkSession, source: Source) -> DataFrame:
    """Rank catalog products at or below their safety stock, largest shortfall first."""
    shop = Shop.open(spark, source)
    low_stock = (
        shop["inventory"].filter(is_low_stock()).join(shop.catalog, "product_id")
    )
    ranked = number_rows(
        low_stock.select("product_id", *_stock_columns(), "last_updated"),
        ["surplus", "product_id"],
        "rank",
    )
    return ranked.select(
        "product_id",
        "rank",
        "category",
        "stock_qty",
        "safety_stock",
        "surplus",
        "last_updated",
    )


def inventory_turnover(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's turnover: units sold, in orders of any status, divided by current stock.

    A product with sales but no stock has a null ratio and is classified as fast moving.
    """
    shop = Shop.open(spark, source)
    sales = shop.items.groupBy("product_id").agg(
        count_distinct("order_id").alias("orders"),
        count("*").alias("units"),
        money_mean("price").alias("avg_selling_price"),
        money_sum("price").alias("total_revenue"),
    )
    units = coalesce_zero("units")
    ratio = try_divide(units, col("stock_qty"))
    movement_class = (
        when(units == 0, "Dead Stock")
        .when(ratio < SLOW_TURNOVER, "Slow Moving")
        .when(ratio < NORMAL_TURNOVER, "Normal")
        .otherwise("Fast Moving")
    )
    return (
        shop.catalog.join(shop["inventory"], "product_id", "left")
        .join(sales, "product_id", "left")
        .select(
            "product_id",
            "category",
            col("stock_qty").alias("current_stock"),
            "safety_stock",
            coalesce_zero("orders").alias("total_orders"),
            units.alias("total_units_sold"),
            "avg_selling_price",
            "total_revenue",
            rounded_ratio(units, "stock_qty", 4).cast("double").alias("turnover_ratio"),
            movement_class.alias("movement_class"),
        )
    )


def turnover_ratios(shop: Shop) -> DataFrame:
    """Select the ``inventory_turnover`` columns used by the fastest and slowest turnover reports."""
    report_columns = [
        "product_id",
        "category",
        "current_stock",
        "total_units_sold",
        "turnover_ratio",
        "movement_class",
    ]
    return inventory_turnover(shop.spark, shop).select(*report_columns)


def _rank_by_turnover(
    products: DataFrame, label: str, order_by: Column, limit: int
) -> DataFrame:
    ranked = top_ranked(products, limit, [order_by, "product_id"])
    return ranked.select(lit(label).alias("side"), "rank", *products.columns)


def fastest_turnover(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Return the products with the highest turnover ratio."""
    products = (
        Shop.open(spark, source)
        .shared(turnover_ratios)
        .filter(col("turnover_ratio").isNotNull())
    )
    return _rank_by_turnover(products, "fastest", desc("turnover_ratio"), limit)


def slowest_turnover(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Return the products with the lowest turnover ratio, nulls first."""
    products = Shop.open(spark, source).shared(turnover_ratios)
    return _rank_by_turnover(
        products, "slowest", asc_nulls_first("turnover_ratio"), limit
    )


def turnover_extremes(
    spark: SparkSession, source: Source, limit: int = 10
) -> DataFrame:
    """Return the fastest- and slowest-moving products in one DataFrame."""
    shop = Shop.open(spark, source)
    shop.expect_reuse(turnover_ratios)
    return fastest_turnover(spark, shop, limit).unionByName(
        slowest_turnover(spark, shop, limit)
    )
