"""Association rules: co-purchased product pairs with their confidence, support and lift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    format_string,
    greatest,
    least,
    lit,
    struct,
    substring,
)

from tillhouse.functions.arithmetic import percent, rounded_ratio
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_ranked
from tillhouse.reports.reviews import order_review_totals
from tillhouse.session import materialize
from tillhouse.sources.shop import Shop, Source

# Minimum support count. Pairs in fewer orders are treated as chance co-occurrences.
MIN_ORDERS = 5
MIN_REVIEW_SCORE = 3
LABEL_CHARACTERS = 8

PAIR = ("product_a", "product_b")
MEASURES = ("co_purchase_count", "confidence_pct", "support_pct", "lift")


def basket_members(items: DataFrame) -> DataFrame:
    return items.select(
        col("order_id").alias("basket"), col("product_id").alias("item")
    )


def order_baskets(shop: Shop) -> Baskets:
    """Build a basket of distinct products for every order, regardless of status or amounts."""
    return Baskets.gather(basket_members(shop["order_items"]))


def frequent_pairs(shop: Shop, min_orders: int) -> DataFrame:
    """Materialize the product pairs that appear in at least ``min_orders`` orders, with their ``co_purchase_count``."""
    return materialize(
        shop.shared(order_baskets)
        .frequent_pairs(min_orders)
        .toDF(*PAIR, "co_purchase_count")
    )


def join_both_products(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Inner join ``attributes`` to both products of each pair, suffixing its columns with ``_a`` and ``_b``."""
    for side in "ab":
        suffixed_cols = [
            col(name).alias(f"{name}_{side}")
            for name in attributes.columns
            if name != "product_id"
        ]
        side_attributes = attributes.select(
            col("product_id").alias(f"product_{side}"), *suffixed_cols
        )
        pairs = lookup_join(pairs, side_attributes, f"product_{side}")
    return pairs


def confidence(antecedent_count_col: str) -> Column:
    """Return the percentage of the antecedent's orders that also contain the consequent."""
    return percent("co_purchase_count", antecedent_count_col).alias("confidence_pct")


def _restore_full_ids(
    shop: Shop, pairs: DataFrame, order_counts: DataFrame
) -> DataFrame:
    """Map each pair's shortened product ids back to full ids, smaller id first, and add each side's order count."""
    ids = (
        shop["order_items"]
        .select("product_id")
        .distinct()
        .withColumn("id", col("product_id"))
    )
    counts_with_ids = order_counts.join(shop.shorten(ids, "product_id"), "product_id")
    joined = join_both_products(
        pairs,
        counts_with_ids.select("product_id", struct("id", "orders").alias("side")),
    )
    first = least("side_a", "side_b")
    second = greatest("side_a", "side_b")
    return joined.withColumns(
        {
            "product_a": first["id"],
            "product_b": second["id"],
            "orders_a": first["orders"],
            "orders_b": second["orders"],
        }
    )


def pair_rules(shop: Shop, min_orders: int, product_id: str | None = None) -> DataFrame:
    """Compute ``MEASURES``, ``orders_a`` and ``orders_b`` for all frequent pairs, or those containing ``product_id``."""
    basket_shop = shop.short("order_id", "product_id") if product_id is None else shop
    baskets = basket_shop.shared(order_baskets)
    if product_id is None:
        pairs = basket_shop.shared(frequent_pairs, min_orders)
    else:
        pairs = baskets.frequent_pairs_with(lit(product_id), min_orders).toDF(
            *PAIR, "co_purchase_count"
        )
    order_counts = (
        baskets.item_counts()
        .filter(col("count") >= min_orders)
        .toDF("product_id", "orders")
    )
    pair_counts = (
        join_both_products(pairs, order_counts)
        if basket_shop is shop
        else _restore_full_ids(shop, pairs, order_counts)
    )
    joint_count = col("co_purchase_count").cast("decimal(15,0)")
    lift_denominator = col("orders_a").cast("decimal(15,0)") * col("orders_b")
    return pair_counts.select(
        *PAIR,
        "co_purchase_count",
        confidence("orders_a"),
        percent("co_purchase_count", lit(baskets.count), 4).alias("support_pct"),
        rounded_ratio(joint_count * baskets.count, lift_denominator, 4)
        .cast("double")
        .alias("lift"),
        "orders_a",
        "orders_b",
    )


def well_reviewed_products(shop: Shop) -> DataFrame:
    """Return products whose ``avg_score``, over all units sold and their orders' reviews, meets ``MIN_REVIEW_SCORE``."""
    shop = shop.short("order_id")
    return (
        lookup_join(shop["order_items"], order_review_totals(shop), "order_id")
        .groupBy("product_id")
        .agg(
            rounded_ratio(F.sum("stars"), F.sum("reviews"), 2)
            .cast("double")
            .alias("avg_score")
        )
        .filter(col("avg_score") >= MIN_REVIEW_SCORE)
    )


def in_stock_products(shop: Shop) -> DataFrame:
    """Return products whose ``stock`` is above their ``safety`` level."""
    in_stock = shop["inventory"].filter(col("stock_qty") > col("safety_stock"))
    return in_stock.select(
        "product_id",
        col("stock_qty").alias("stock"),
        col("safety_stock").alias("safety"),
    )


def product_pair_rules(
    spark: SparkSession,
    source: Source,
    min_orders: int = MIN_ORDERS,
    share_places: int | None = None,
) -> DataFrame:
    """Return association rules for product pairs that appear in at least ``min_orders`` orders, smaller id first.

    Confidence is the share of the first product's orders that contain both, support is the share of all orders that do,
    and lift is the ratio of observed to expected co-occurrences. Lift is exact by default. Reports from
    fixed-point databases first round the second product's share of all orders; ``share_places=5`` reproduces this.
    """
    shop = Shop.open(spark, source)
    rules = pair_rules(shop, min_orders)
    if share_places is not None:
        scale_factor = lit(10**share_places).cast("decimal(15,0)")
        scaled_share = rounded_ratio(
            col("orders_b") * scale_factor, lit(shop.shared(order_baskets).count), 0
        )
        lift = rounded_ratio(
            col("co_purchase_count") * scale_factor, col("orders_a") * scaled_share, 4
        )
        rules = rules.withColumn("lift", lift.cast("double"))
    return rules.select(*PAIR, *MEASURES)


def well_reviewed_pairs(
    spark: SparkSession, source: Source, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return the rules where both products have an average review score of at least three stars."""
    shop = Shop.open(spark, source)
    rules = join_both_products(
        pair_rules(shop, min_orders), well_reviewed_products(shop)
    )
    return rules.select(*PAIR, *MEASURES, "avg_score_a", "avg_score_b")


def in_stock_pairs(
    spark: SparkSession, source: Source, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return the rules where both products are above their safety stock level."""
    shop = Shop.open(spark, source)
    rules = join_both_products(pair_rules(shop, min_orders), in_stock_products(shop))
    return rules.select(*PAIR, *MEASURES, "stock_a", "safety_a", "stock_b", "safety_b")


def _top_pairs(shop: Shop, measure: str, limit: int, min_orders: int) -> DataFrame:
    rules = join_both_products(
        shop.shared(pair_rules, min_orders),
        shop.catalog.withColumnRenamed("category", "cat"),
    )
    return top_ranked(rules, limit, [desc(measure), *PAIR])


def top_pairs_by_count(
    spark: SparkSession, source: Source, limit: int = 20, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return the top pairs of catalog products by co-purchase count, with their categories."""
    ranked = _top_pairs(
        Shop.open(spark, source), "co_purchase_count", limit, min_orders
    )
    return ranked.select(
        *PAIR, "rank", "cat_a", "cat_b", "co_purchase_count", "confidence_pct"
    )


def top_pairs_by_lift(
    spark: SparkSession, source: Source, limit: int = 20, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return the top pairs of catalog products by lift, with their categories and a short chart label."""
    ranked = _top_pairs(Shop.open(spark, source), "lift", limit, min_orders)
    label = format_string(
        "%s... + %s...", *[substring(side, 1, LABEL_CHARACTERS) for side in PAIR]
    )
    return ranked.select(
        *PAIR, *MEASURES, "rank", "cat_a", "cat_b", label.alias("pair_label")
    )
