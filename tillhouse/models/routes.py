"""Plan faster delivery routes to the states with the longest delivery times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    least,
    row_number,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.dates import shipping_days
from tillhouse.functions.geo import great_circle_km
from tillhouse.reports.geography import delivered_shipments
from tillhouse.sources.shop import Shop, Source


def _lane_stats(shop: Shop) -> DataFrame:
    """Aggregate shipments per lane (origin and destination state).

    ``shipments`` and ``days`` cover all shipments. Distance statistics cover only the geocoded (``located``) ones.
    """
    shipments = delivered_shipments(shop).withColumn("days", shipping_days())
    km = col("km")
    return (
        shipments.filter(col("days") >= 0)
        .dropna(subset=["seller_state", "customer_state"])
        .groupBy(
            col("seller_state").alias("origin_state"),
            col("customer_state").alias("destination_state"),
        )
        .agg(
            count("*").alias("shipments"),
            avg("days").alias("days"),
            count(km).alias("located"),
            avg(when(km.isNotNull(), col("days"))).alias("located_days"),
            avg(km).alias("km"),
            avg(km * col("days")).alias("km_days"),
            avg(km * km).alias("km_km"),
            avg("seller_lat").alias("lat"),
            avg("seller_lng").alias("lng"),
        )
    )


def delivery_route_plan(
    spark: SparkSession,
    source: Source,
    slow_days: float = 20.0,
    min_hub_shipments: int = 2,
) -> DataFrame:
    """For each lane into a slow state, propose a route through a hub that stocks goods closer to the customers.

    A state is slow if its shipments average at least ``slow_days``. Its hub is the nearest origin that has sent it
    at least ``min_hub_shipments`` shipments. Goods are stocked at the hub in advance, so customers wait only for the
    last leg. Time saved is estimated from the regression slope of days on kilometres within destination states,
    which excludes state-specific delays that rerouting cannot remove. ``priority`` 1 saves the most shipment-days.
    Counts and days use all shipments; distances use only those with coordinates.
    """
    state_window = Window.partitionBy("destination_state")
    global_window = Window.partitionBy()

    def weighted_state_mean(value_col: str, weight_col: str) -> Column:
        return try_divide(
            F.sum(col(value_col) * col(weight_col)).over(state_window),
            F.sum(weight_col).over(state_window),
        )

    def sum_cross_deviations(
        xy_mean_col: str, x_mean_col: str, y_mean_col: str
    ) -> Column:
        return F.sum(
            col("located") * (col(xy_mean_col) - col(x_mean_col) * col(y_mean_col))
        ).over(global_window)

    can_be_hub = col("shipments") >= min_hub_shipments
    hub = F.min(when(can_be_hub, struct("km", "origin_state", "lat", "lng"))).over(
        state_window
    )
    days_per_km = try_divide(
        sum_cross_deviations("km_days", "state_km", "state_located_days"),
        sum_cross_deviations("km_km", "state_km", "state_km"),
    )
    # There is at most one lane per pair of states, so these windows stay small.
    lanes = (
        _lane_stats(Shop.open(spark, source))
        .withColumns(
            {"state_days": weighted_state_mean("days", "shipments"), "hub": hub}
        )
        .withColumns(
            {
                f"state_{name}": weighted_state_mean(name, "located")
                for name in ("km", "located_days")
            }
        )
        .withColumn("days_per_km", days_per_km)
        .withColumn(
            "saved",
            least(col("days_per_km") * (col("km") - col("hub.km")), col("days")),
        )
        .filter(
            (col("state_days") >= slow_days)
            & (col("km") > col("hub.km"))
            & (col("days_per_km") > 0)
        )
        .withColumn("total_saved", F.round(col("saved") * col("shipments"), 1))
    )
    priority = row_number().over(
        Window.orderBy(desc("total_saved"), "destination_state", "origin_state")
    )
    return lanes.select(
        priority.alias("priority"),
        "origin_state",
        col("hub.origin_state").alias("hub_state"),
        "destination_state",
        "shipments",
        F.round("km").alias("direct_km"),
        F.round(great_circle_km("lat", "lng", "hub.lat", "hub.lng")).alias("trunk_km"),
        F.round("hub.km").alias("last_leg_km"),
        F.round("days", 1).alias("current_days"),
        F.round(col("days") - col("saved"), 1).alias("expected_days"),
        col("total_saved").alias("shipment_days_saved"),
    )
