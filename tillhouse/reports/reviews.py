"""Review scores and merchant reply times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from tillhouse.functions.arithmetic import percent_of_total, rounded_mean
from tillhouse.functions.dates import hours_between, format_year_month, shipping_days
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.quantiles import exact_median
from tillhouse.session import materialize
from tillhouse.sources.shop import Shop, Source

NEGATIVE_SCORES = (1, 2)


def order_review_totals(shop: Shop) -> DataFrame:
    """Aggregate reviews per order: count (``reviews``), score sum (``stars``) and negative count (``negative``)."""
    return (
        shop.reviews()
        .groupBy("order_id")
        .agg(
            count("*").alias("reviews"),
            F.sum("review_score").alias("stars"),
            count_if(col("review_score").isin(*NEGATIVE_SCORES)).alias("negative"),
        )
    )


def review_score_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and percentage of reviews per score, across all orders."""
    score_counts = (
        Shop.open(spark, source)
        .reviews()
        .groupBy("review_score")
        .agg(count("*").alias("review_count"))
    )
    return score_counts.withColumn("pct", percent_of_total("review_count")).orderBy(
        "review_score"
    )


def review_score_vs_shipping(spark: SparkSession, source: Source) -> DataFrame:
    """Return the review score distribution of delivered orders, with the mean shipping days per score."""
    shop = Shop.open(spark, source).short("order_id")
    return (
        lookup_join(shop.reviews(), shop.delivered_orders, "order_id")
        .groupBy("review_score")
        .agg(
            count("*").alias("review_count"),
            rounded_mean(shipping_days(), 1).alias("avg_shipping_days"),
        )
        .select(
            "review_score",
            "review_count",
            percent_of_total("review_count").alias("pct"),
            "avg_shipping_days",
        )
        .orderBy("review_score")
    )


def review_reply_times(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate reply counts and reply times per month and score. Replies dated before their review are ignored."""
    created_col = "review_creation_date"
    answered_col = "review_answer_timestamp"
    reply_hours = when(
        col(answered_col) >= col(created_col), hours_between(created_col, answered_col)
    )
    reviews = Shop.open(spark, source).reviews(created_col, answered_col)
    replies = materialize(
        reviews.select(
            format_year_month(created_col).alias("month"),
            "review_score",
            reply_hours.alias("hours"),
        )
    )
    keys = ["month", "review_score"]
    summary = replies.groupBy(*keys).agg(
        count("*").alias("review_count"),
        count("hours").alias("answered_count"),
        avg("hours").alias("avg_reply_hours"),
    )
    return summary.join(
        exact_median(replies, keys, "hours", bin_width=1, name="median_reply_hours"),
        keys,
        "left",
    )
