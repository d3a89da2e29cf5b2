"""Customer value reports: recency, frequency and monetary (RFM) segmentation, repeat purchases and retention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    element_at,
    lit,
    months_between,
    to_date,
    trunc,
    when,
)

from tillhouse.functions.arithmetic import (
    money_mean,
    money_sum,
    percent,
    percent_of_total,
    rounded_mean,
)
from tillhouse.functions.dates import calendar_days_between, format_year_month
from tillhouse.operators.quantiles import add_ntiles
from tillhouse.reports.revenue import delivered_sales
from tillhouse.schema import PERSON, PURCHASED
from tillhouse.session import materialize
from tillhouse.sources.shop import Shop, Source

SCORE_LEVELS = 5

# Labels for recency scores 1 to 5: full labels for the segment report, short ones for charts.
SEGMENT_LABELS = (
    "Lost Customers",
    "At Risk",
    "Potential Loyalists",
    "Loyal Customers",
    "Champions",
)
CHART_LABELS = ("Lost", "At Risk", "Potential", "Loyal", "Champions")


def buyer_measures(shop: Shop) -> DataFrame:
    """Compute and materialize each person's ``recency``, ``frequency`` and ``monetary`` from their delivered orders.

    Recency is measured in days before the shop's latest order of any status. Monetary value excludes freight.
    """
    latest_purchase = shop["shop_orders"].agg(F.max(PURCHASED)).scalar()
    shop = shop.short("order_id", "customer_id")
    buyers = (
        shop.with_customers(delivered_sales(shop))
        .groupBy(PERSON)
        .agg(
            F.max(PURCHASED).alias("last_purchase"),
            count("*").alias("frequency"),
            money_sum("price").alias("monetary"),
        )
    )
    recency = calendar_days_between("last_purchase", latest_purchase).alias("recency")
    return materialize(buyers.select(PERSON, recency, "frequency", "monetary"))


def score_measures() -> dict[str, Column]:
    """Map each RFM score to an integer sort key, where higher means a better customer."""
    return {
        "r_score": -col("recency").cast("long"),
        "f_score": col("frequency"),
        "m_score": (col("monetary") * 100).cast("long"),
    }


def _scored_buyers(shop: Shop) -> DataFrame:
    scored = add_ntiles(
        shop.shared(buyer_measures), score_measures(), PERSON, SCORE_LEVELS
    )
    return scored.withColumn("rfm_segment", concat("r_score", "f_score", "m_score"))


def _segment_label(labels: Sequence[str]) -> Column:
    return element_at(lit(list(labels)), col("r_score")).alias("segment_label")


def customer_rfm(spark: SparkSession, source: Source) -> DataFrame:
    """Score every buyer from 1 to 5 on each RFM measure by quintile, breaking ties by id."""
    return Shop.open(spark, source).shared(_scored_buyers)


def rfm_segment_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the size, averages and label of each three-digit segment. The label depends only on the recency score."""
    return (
        customer_rfm(spark, source)
        .groupBy("rfm_segment", "r_score")
        .agg(
            count("*").alias("customer_count"),
            money_mean("monetary").alias("avg_monetary"),
            rounded_mean("frequency", 1).alias("avg_frequency"),
            rounded_mean("recency", 1).alias("avg_recency"),
        )
        .select("*", _segment_label(SEGMENT_LABELS))
        .drop("r_score")
    )


def rfm_label_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the customer count and mean spend for each of the five segment labels."""
    buyers = Shop.open(spark, source).shared(buyer_measures)
    return (
        add_ntiles(
            buyers, {"r_score": score_measures()["r_score"]}, PERSON, SCORE_LEVELS
        )
        .groupBy(_segment_label(CHART_LABELS))
        .agg(
            count("*").alias("customer_count"),
            money_mean("monetary").alias("avg_monetary"),
        )
    )


def repurchase_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Count one-time and repeat buyers, bucketed by number of delivered orders across all their customer ids."""
    shop = Shop.open(spark, source).short("customer_id")
    order_count = col("count")
    frequency_bucket = (
        when(order_count == 1, "One-time")
        .when(order_count <= 3, "2-3 times")
        .when(order_count <= 5, "4-5 times")
        .otherwise("6+ times")
    )
    return (
        shop.with_customers(shop.delivered_orders)
        .groupBy(PERSON)
        .count()
        .groupBy(frequency_bucket.alias("purchase_frequency"))
        .agg(count("*").alias("customer_count"))
        .withColumn("pct", percent_of_total("customer_count"))
        .orderBy(desc("customer_count"), "purchase_frequency")
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by month of first purchase.

    Only delivered orders count. Orders are pre-aggregated per person and month, so the number of months bounds the
    partition size of both windows.
    """
    shop = Shop.open(spark, source)
    first_month = F.min("month").over(Window.partitionBy(PERSON))
    months_later = months_between("month", "first_month").cast("int")
    return (
        shop.with_customers(shop.delivered_orders)
        .groupBy(PERSON, trunc(to_date(PURCHASED), "month").alias("month"))
        .count()
        .withColumn("first_month", first_month)
        .groupBy(
            format_year_month("first_month").alias("cohort"),
            months_later.alias("months_later"),
        )
        .agg(count("*").alias("buyers"), F.sum("count").alias("order_count"))
        .withColumn("cohort_size", F.max("buyers").over(Window.partitionBy("cohort")))
        .withColumn("retention_pct", percent("buyers", "cohort_size"))
    )
