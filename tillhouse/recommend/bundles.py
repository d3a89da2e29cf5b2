"""Frequent itemsets and connected components of co-purchased products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    col,
    count,
    explode,
    lit,
    struct,
)

from tillhouse.functions.arithmetic import percent
from tillhouse.operators.baskets import Baskets, count_frequent_pairs
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.recommend.rules import MIN_ORDERS, PAIR, frequent_pairs, order_baskets
from tillhouse.session import materialize
from tillhouse.sources.shop import Shop, Source


def frequent_product_sets(
    spark: SparkSession, source: Source, max_size: int = 4, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return the itemsets of two to ``max_size`` products that appear in at least ``min_orders`` orders.

    Itemsets are built level by level, extending only frequent ones (Apriori). Each candidate is the union of two
    itemsets that differ in their last product and co-occur in an order, so every level reduces to frequent pair mining.
    """
    initial_baskets = baskets = Shop.open(spark, source).shared(order_baskets)
    levels = []
    for size in range(2, max_size + 1):
        product_set = (array("a", "b") if size == 2 else array_union("a", "b")).alias(
            "item"
        )
        cooccurrences = (
            materialize(baskets.meetings(min_orders))
            if size < max_size
            else baskets.meetings(min_orders)
        )
        frequent = materialize(count_frequent_pairs(cooccurrences, min_orders))
        levels.append(frequent.select(product_set, "count"))
        if size < max_size:
            matched = lookup_join(cooccurrences, frequent, ["a", "b"], "left_semi")
            baskets = Baskets.gather(
                materialize(
                    matched.select(struct("basket", "a").alias("basket"), product_set)
                )
            )
    return union_all(levels).select(
        array_join("item", ",").alias("product_set"),
        F.size("item").alias("set_size"),
        col("count").alias("order_count"),
        percent("count", lit(initial_baskets.count), 4).alias("support_pct"),
    )


def co_purchase_groups(
    spark: SparkSession, source: Source, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Group products into connected components of frequent pairs. ``group_id`` is the group's smallest product id."""
    pairs = Shop.open(spark, source).shared(frequent_pairs, min_orders)
    members = connected_components(pairs, *PAIR).toDF("product_id", "group_id")
    partner_counts = (
        pairs.select(explode(array(*PAIR)).alias("product_id"))
        .groupBy("product_id")
        .count()
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup_join(
        members.join(partner_counts, "product_id"), group_sizes, "group_id"
    ).select(
        "product_id", "group_id", "group_size", col("count").alias("partner_count")
    )
