"""Approximate dashboard metrics from mergeable sketches, which trade a bounded error for much smaller shuffles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from tillhouse.functions.dates import hours_between, format_year_month
from tillhouse.reports.customers import SCORE_LEVELS, buyer_measures, score_measures
from tillhouse.schema import DELIVERED, PERSON, PURCHASED
from tillhouse.sources.shop import Shop, Source

# Quantile sketches have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000
# HyperLogLog sketches use 2**14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def approx_monthly_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct buyers of delivered orders per month and state, per month, per state and overall.

    HyperLogLog sketches are built once per month and state. The rollups merge those sketches, so each level
    counts a buyer only once.
    """
    shop = Shop.open(spark, source)
    sketches = (
        shop.with_customers(shop.delivered_orders)
        .filter(col("customer_state").isNotNull())
        .groupBy(
            format_year_month(PURCHASED).alias("month"),
            col("customer_state").alias("state"),
        )
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg(PERSON, SKETCH_BITS).alias("buyers"),
        )
    )
    grouping_level = get(
        lit(["month_state", "month", "state", "all"]), grouping_id().cast("int")
    )
    return (
        sketches.cube("month", "state")
        .agg(
            grouping_level.alias("level"),
            F.sum("orders").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
        .select("level", "month", "state", "order_count", "approx_buyers")
    )


def approx_delivery_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of hours from purchase to delivery, per customer state."""
    shop = Shop.open(spark, source)
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        hours_between(PURCHASED, DELIVERED),
        [p / 100 for p in percentiles],
        RANK_ACCURACY,
    )
    return (
        shop.with_customers(
            shop.delivered_orders.filter(col(DELIVERED) >= col(PURCHASED))
        )
        .groupBy("customer_state")
        .agg(
            count("*").alias("order_count"),
            *[
                estimates[index].alias(f"p{p}_hours")
                for index, p in enumerate(percentiles)
            ],
        )
    )


def approx_rfm_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute RFM scores from approximate quintiles. Unlike in ``customer_rfm``, ties get the same score."""
    buyers = Shop.open(spark, source).shared(buyer_measures)
    measures = score_measures()
    probabilities = [level / SCORE_LEVELS for level in range(1, SCORE_LEVELS)]
    cutoffs = buyers.agg(
        *[
            percentile_approx(measure, probabilities, RANK_ACCURACY).alias(name)
            for name, measure in measures.items()
        ]
    ).first()
    return buyers.withColumns(
        {
            name: sum(
                ((measure > cutoff).cast("int") for cutoff in cutoffs[name] or []),
                lit(1),
            )
            for name, measure in measures.items()
        }
    )


def approx_best_sellers(
    spark: SparkSession, source: Source, min_share: float = 0.001
) -> DataFrame:
    """Find products with at least ``min_share`` of all units sold, in one pass with a frequent-items sketch.

    The sketch is sized for an error below ``min_share / 4``. Filtering at ``0.75 * min_share`` therefore gives
    no false negatives and excludes every product with a share below ``min_share / 2``.
    """
    threshold = 0.75 * min_share
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(16 / min_share)
    frequent_items = call_function(
        "approx_top_k", "product_id", lit(k), lit(max_items_tracked)
    )
    return (
        Shop.open(spark, source)["order_items"]
        .agg(frequent_items.alias("frequent"), count("*").alias("total_units"))
        .select(inline("frequent").alias("product_id", "approx_units"), "total_units")
        .filter(col("approx_units") >= threshold * col("total_units"))
    )
