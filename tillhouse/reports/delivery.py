"""Delivery time reports by customer state and by fulfillment stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.functions.arithmetic import percent, rounded_mean
from tillhouse.functions.dates import hours_between, format_year_month, shipping_days
from tillhouse.operators.quantiles import exact_median
from tillhouse.schema import DELIVERED
from tillhouse.sources.shop import Shop, Source

# Exclusive upper bounds on a state's mean shipping days for the fast and medium speed bands.
FAST_DAYS = 15
MEDIUM_DAYS = 25

# Start and end timestamp columns for each stage.
STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handling": ("order_approved_at", "order_delivered_carrier_date"),
    "carrier": ("order_delivered_carrier_date", DELIVERED),
    "versus_estimate": ("order_estimated_delivery_date", DELIVERED),
}


def delivery_time_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return shipping days, on-time rate and speed band per customer state. Orders with no estimate count as late."""
    shop = Shop.open(spark, source).short("customer_id")
    on_time_count = count_if(col(DELIVERED) <= col("order_estimated_delivery_date"))
    avg_days = col("avg_shipping_days")
    speed_band = (
        when(avg_days < FAST_DAYS, "fast")
        .when(avg_days < MEDIUM_DAYS, "medium")
        .otherwise("slow")
    )
    return (
        shop.with_customers(shop.delivered_orders.filter(col(DELIVERED).isNotNull()))
        .withColumn("days", shipping_days())
        .groupBy("customer_state")
        .agg(
            count("*").alias("delivered_orders"),
            rounded_mean("days", 1).alias("avg_shipping_days"),
            F.min("days").alias("min_days"),
            F.max("days").alias("max_days"),
            percent(on_time_count, count("*")).alias("on_time_rate_pct"),
        )
        .withColumn("speed_band", speed_band)
    )


def order_stage_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the hours spent in each stage per purchase month. Out-of-order timestamps give negative durations."""
    stages = [
        struct(lit(stage).alias("stage"), hours_between(start, end).alias("hours"))
        for stage, (start, end) in STAGES.items()
    ]
    durations = (
        Shop.open(spark, source)["shop_orders"]
        .withColumn("month", format_year_month("order_purchase_timestamp"))
        .select("month", inline(array(*stages)))
        .filter(col("hours").isNotNull())
    )
    keys = ["month", "stage"]
    summary = durations.groupBy(*keys).agg(
        count("*").alias("order_count"),
        count_if(col("hours") < 0).alias("negative_count"),
        avg("hours").alias("avg_hours"),
        F.max("hours").alias("max_hours"),
    )
    medians = exact_median(durations, keys, "hours", bin_width=1, name="median_hours")
    return summary.join(medians, keys).select(
        *keys, "order_count", "negative_count", "avg_hours", "median_hours", "max_hours"
    )
