"""Item-to-item product recommendations based on association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, inline, struct

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_per_key
from tillhouse.recommend.rules import (
    MEASURES,
    MIN_ORDERS,
    confidence,
    join_both_products,
    pair_rules,
    in_stock_products,
    well_reviewed_products,
)
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.store import Replace, Store

RULES = "product_pair_rules"
SUGGESTIONS = "product_suggestions"
SUGGESTED = "recommended_product_id"


def rules_to_suggestions(rules: DataFrame, both_ways: bool) -> DataFrame:
    """Convert rules to rows of ``product_id`` and recommended product, with confidence computed per direction."""
    directions = [
        struct(
            col(f"product_{antecedent}").alias("product_id"),
            col(f"product_{consequent}").alias(SUGGESTED),
            confidence(f"orders_{antecedent}"),
        )
        for antecedent, consequent in (["ab", "ba"] if both_ways else ["ab"])
    ]
    return rules.select(
        inline(array(*directions)), "co_purchase_count", "support_pct", "lift"
    )


def _top_per_product(candidates: DataFrame, limit: int) -> DataFrame:
    return top_per_key(
        candidates,
        ["product_id"],
        limit,
        [desc("lift"), desc("co_purchase_count"), SUGGESTED],
    )


def product_recommendations(
    spark: SparkSession,
    source: Source,
    product_id: str | None = None,
    limit: int = 10,
    both_ways: bool = False,
    min_orders: int = MIN_ORDERS,
) -> DataFrame:
    """Recommend the catalog products with the highest lift for every product, or for a single ``product_id``.

    To match the existing lookup, a pair only recommends the larger id for the smaller one unless ``both_ways`` is set.
    """
    shop = Shop.open(spark, source)
    candidates = rules_to_suggestions(
        pair_rules(shop, min_orders, product_id), both_ways
    )
    if product_id is not None:
        candidates = candidates.filter(col("product_id") == product_id)
    known_candidates = lookup_join(
        candidates, shop.catalog.toDF(SUGGESTED, "category"), SUGGESTED
    )
    return _top_per_product(known_candidates, limit).select(
        "product_id", "rank", SUGGESTED, "category", *MEASURES
    )


def recommendation_publish(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    limit: int = 10,
    min_orders: int = MIN_ORDERS,
) -> DataFrame:
    """Publish the pair rules and a serving table of bidirectional suggestions among well-reviewed, in-stock products.

    Both tables are replaced atomically. The serving table is sorted by product, so ``suggestions_for`` skips most of it.
    """
    shop = Shop.open(spark, source)
    store = Store.for_job(spark, output_dir, "recommendations")
    rules = store.write(RULES, pair_rules(shop, min_orders))
    eligible = (
        well_reviewed_products(shop)
        .join(in_stock_products(shop), "product_id")
        .select("product_id")
    )
    ranked = _top_per_product(
        rules_to_suggestions(
            join_both_products(rules.read(spark), eligible), both_ways=True
        ),
        limit,
    )
    serving = ranked.select(
        "product_id", "rank", SUGGESTED, "co_purchase_count", "confidence_pct", "lift"
    )
    store.publish(
        Replace(RULES, rules),
        Replace(SUGGESTIONS, serving.orderBy("product_id", "rank")),
    )
    return store.read(SUGGESTIONS)


def suggestions_for(
    spark: SparkSession, output_dir: str, product_id: str, limit: int = 10
) -> DataFrame:
    """Look up a product's suggestions in the latest serving table published to ``output_dir``."""
    serving = Store(spark, output_dir).read(SUGGESTIONS)
    return serving.filter(
        (col("product_id") == product_id) & (col("rank") <= limit)
    ).orderBy("rank")
