"""Cross-sell reports based on category co-occurrence within orders.

The category dictionary is a short, curated list. It bounds the number of categories per order and the size of
every table here, regardless of order volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    sort_array,
    when,
)

from tillhouse.functions.arithmetic import coalesce_zero, percent
from tillhouse.operators.baskets import mirror_pairs, explode_pairs
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_ranked
from tillhouse.session import materialize
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.store import Replace, Store

CELL = ("category_a", "category_b")


def category_pairs(shop: Shop) -> DataFrame:
    """Return materialized order counts for each pair of distinct categories, in both directions."""
    shop = shop.short("order_id", "product_id")
    category_sets = (
        lookup_join(
            shop["order_items"],
            shop.catalog.filter(col("category").isNotNull()),
            "product_id",
        )
        .groupBy("order_id")
        .agg(sort_array(collect_set("category")).alias("items"))
        .groupBy("items")
        .count()
    )
    pairs = (
        explode_pairs(category_sets)
        .groupBy("a", "b")
        .agg(F.sum("count").alias("co_purchase_count"))
    )
    return materialize(mirror_pairs(pairs, *CELL))


def category_cross_sell(spark: SparkSession, source: Source) -> DataFrame:
    """Return each category pair's co-purchase count and its percentage of the total for ``category_a``."""
    category_total = F.sum("co_purchase_count").over(Window.partitionBy("category_a"))
    pairs = Shop.open(spark, source).shared(category_pairs)
    return pairs.withColumn(
        "pct_of_category_a", percent("co_purchase_count", category_total)
    )


def top_cross_sell(spark: SparkSession, source: Source, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` rows of ``category_cross_sell`` by co-purchase count."""
    return (
        category_cross_sell(spark, source)
        .orderBy(desc("co_purchase_count"), *CELL)
        .limit(limit)
    )


def cross_sell_cells(spark: SparkSession, source: Source, size: int = 15) -> DataFrame:
    """Return co-purchase counts for all pairs of the ``size`` most cross-sold categories, with 0 for missing pairs."""
    pairs = Shop.open(spark, source).shared(category_pairs)
    category_totals = pairs.groupBy("category_a").agg(
        F.sum("co_purchase_count").alias("weight")
    )
    top_categories = top_ranked(category_totals, size, [desc("weight"), "category_a"])
    category_names = top_categories.agg(collect_list("category_a").alias("names"))
    cells = category_names.withColumn("category_a", explode("names")).withColumn(
        "category_b", explode("names")
    )
    return cells.join(pairs, list(CELL), "left").select(
        *CELL, coalesce_zero("co_purchase_count").alias("co_purchase_count")
    )


def pivot_matrix(cells: DataFrame) -> DataFrame:
    """Pivot the cells into a matrix with one row and one column per category.

    Spark column names are case-insensitive, so a name that collides with an earlier one gets a trailing underscore.
    """
    columns = {"category_a": col("category_a")}
    for (category,) in (
        cells.select("category_b").distinct().orderBy("category_b").collect()
    ):
        alias = category
        while alias.lower() in columns:
            alias += "_"
        columns[alias.lower()] = F.sum(
            when(col("category_b") == category, col("co_purchase_count"))
        ).alias(alias)
    _, *sums = columns.values()
    return (
        cells.groupBy("category_a").agg(*sums).orderBy("category_a")
        if sums
        else cells.select("category_a")
    )


def cross_sell_matrix(
    spark: SparkSession, source: Source, output_dir: str | None = None, size: int = 15
) -> DataFrame:
    """Publish the heat map of the most cross-sold categories in long and wide format, and return the long table."""
    store = Store.for_job(spark, output_dir, "cross-sell")
    cells = store.write("cross_sell_cells", cross_sell_cells(spark, source, size))
    store.publish(
        Replace("cross_sell_cells", cells),
        Replace("cross_sell_wide", pivot_matrix(cells.read(spark))),
    )
    return store.read("cross_sell_cells")
