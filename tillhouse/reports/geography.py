"""Customer and seller locations, and the shipping lanes between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tillhouse.functions.arithmetic import money_sum, coalesce_zero
from tillhouse.functions.dates import shipping_days
from tillhouse.functions.geo import great_circle_km
from tillhouse.operators.joins import lookup_join
from tillhouse.schema import DELIVERED
from tillhouse.sources.shop import Shop, Source

# The country's bounding box in degrees. Points outside it have swapped, sign-flipped or zeroed coordinates.
LATITUDES = (-34, 5)
LONGITUDES = (-74, -35)


def zip_centres(shop: Shop) -> DataFrame:
    """Return the count and centroid (``lat``, ``lng``) of the distinct in-country points for each ``zip``."""
    points = (
        shop["geolocation"]
        .filter(
            col("geolocation_lat").between(*LATITUDES)
            & col("geolocation_lng").between(*LONGITUDES)
        )
        .select(
            col("geolocation_zip_code_prefix").alias("zip"),
            "geolocation_lat",
            "geolocation_lng",
        )
        .distinct()
    )
    # Decimal sums are exact, so the centroid doesn't depend on row order.
    means = [
        (F.sum(f"geolocation_{axis}").cast("double") / count("*")).alias(axis)
        for axis in ("lat", "lng")
    ]
    return points.groupBy("zip").agg(count("*").alias("points"), *means)


def located(shop: Shop, entity: str) -> DataFrame:
    """Add ``<entity>_points``, ``_lat`` and ``_lng`` to the table for ``entity`` ('customer' or 'seller')."""
    zip_column = f"{entity}_zip_code_prefix"
    centroids = zip_centres(shop).toDF(
        zip_column, f"{entity}_points", f"{entity}_lat", f"{entity}_lng"
    )
    return lookup_join(shop[f"{entity}s"], centroids, zip_column, "left")


def seller_to_customer_km() -> Column:
    return great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")


def delivered_shipments(shop: Shop) -> DataFrame:
    """Return one row per known seller in each delivered order of a known customer, with both locations and ``km``."""
    freight_totals = shop.items.groupBy("order_id", "seller_id").agg(
        F.sum("freight_value").alias("freight")
    )
    delivered = shop.delivered_orders.filter(col(DELIVERED).isNotNull())
    orders = lookup_join(delivered, located(shop, "customer"), "customer_id")
    shipments = lookup_join(
        lookup_join(freight_totals, orders, "order_id"),
        located(shop, "seller"),
        "seller_id",
    )
    return shipments.withColumn("km", seller_to_customer_km())


def customer_coordinates(spark: SparkSession, source: Source) -> DataFrame:
    """Return every customer with their zip code's centroid, which is null if the zip has no valid coordinates."""
    return located(Shop.open(spark, source), "customer").select(
        "customer_id",
        "customer_zip_code_prefix",
        coalesce_zero("customer_points").alias("point_count"),
        col("customer_lat").alias("lat"),
        col("customer_lng").alias("lng"),
    )


def shipping_lanes(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate shipments, freight, shipping days and distance per lane (seller state to customer state)."""
    return (
        delivered_shipments(Shop.open(spark, source))
        .groupBy("seller_state", "customer_state")
        .agg(
            count("*").alias("shipments"),
            money_sum("freight").alias("total_freight"),
            avg(shipping_days()).alias("avg_shipping_days"),
            count("km").alias("located_shipments"),
            avg("km").alias("avg_km"),
        )
    )
