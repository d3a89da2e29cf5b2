"""Find shortest paths by transit time through the carrier network of depots and legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    least,
    lit,
    struct,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.schema import LONG
from tillhouse.session import materialize
from tillhouse.sources.shop import Shop, Source

_STOP_KEYS = ["origin_state", "depot_id"]


def _usable_legs(shop: Shop, depots: DataFrame) -> DataFrame:
    """Return the legs with positive transit days and capacity, with their origin as ``depot_id``.

    ``room`` is the minimum of the leg's capacity and its destination depot's capacity.
    """
    destinations = depots.select(
        col("depot_id").alias("to_depot_id"), col("capacity").alias("depot_capacity")
    )
    valid_legs = shop["carrier_legs"].filter(
        (col("transit_days") > 0) & (col("capacity") > 0)
    )
    legs = lookup_join(valid_legs, destinations, "to_depot_id")
    effective_capacity = least("capacity", "depot_capacity").alias("room")
    return legs.select(
        "leg_id",
        col("from_depot_id").alias("depot_id"),
        "to_depot_id",
        "transit_days",
        effective_capacity,
    )


def fastest_carrier_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fastest path from each state to every other reachable state, with its capacity.

    A leg is usable if its transit days, its capacity and the capacities of both its depots are positive. Ties are
    broken by fewest legs, then by lowest leg IDs. ``capacity`` is the minimum over the path's legs and depots.
    Each iteration adds one leg to the paths that improved in the previous iteration.
    """
    shop = Shop.open(spark, source)
    depots = shop["depots"].filter(col("capacity") > 0)
    legs = materialize(_usable_legs(shop, depots))
    path = col("chain")
    initial_path = struct(
        lit(0).cast(LONG).alias("transit_days"),
        lit(0).alias("leg_count"),
        array().cast("array<long>").alias("leg_ids"),
        "capacity",
    )
    extended_path = struct(
        (path["transit_days"] + col("transit_days")).alias("transit_days"),
        (path["leg_count"] + 1).alias("leg_count"),
        array_append(path["leg_ids"], col("leg_id")).alias("leg_ids"),
        least(path["capacity"], "room").alias("capacity"),
    )
    depots_with_state = depots.dropna(subset="depot_state")
    best_paths = frontier = depots_with_state.select(
        "depot_state", "depot_id", initial_path
    ).toDF(*_STOP_KEYS, "chain")
    leg_count = 0
    while not frontier.isEmpty():
        candidates = lookup_join(frontier, legs, "depot_id").select(
            "origin_state", "to_depot_id", extended_path
        )
        best_paths = materialize(
            best_paths.union(candidates)
            .groupBy(*_STOP_KEYS)
            .agg(F.min(path).alias("chain"))
        )
        leg_count = leg_count + 1
        frontier = best_paths.filter(path["leg_count"] == leg_count)
    return (
        lookup_join(
            best_paths,
            depots_with_state.select(
                "depot_id", col("depot_state").alias("destination_state")
            ),
            "depot_id",
        )
        .filter(col("origin_state") != col("destination_state"))
        .groupBy("origin_state", "destination_state")
        .agg(F.min(path).alias("chain"))
        .select("origin_state", "destination_state", "chain.*")
        .withColumn("leg_ids", array_join(col("leg_ids").cast("array<string>"), ","))
    )
