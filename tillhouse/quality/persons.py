"""Deduplicate customers to one row per person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tillhouse.operators.joins import lookup_join
from tillhouse.schema import CUSTOMERS, PERSON, SHOP_ORDERS
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.store import ParquetPart, Replace, Store


def merge_repeat_customers(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Keep each person's smallest customer ID and remap all their orders to it, so that no order is lost.

    Publishes both tables, plus the removed duplicates with their surviving ID. Returns every order's old and new
    customer ID.
    """
    shop = Shop.open(spark, source)
    store = Store.for_job(spark, output_dir, "customer-merge")
    survivor_ids_df = (
        shop["customers"].groupBy(PERSON).agg(F.min("customer_id").alias("survivor_id"))
    )
    survivors_part, duplicates_part = store.write_split(
        "customers",
        lookup_join(shop["customers"], survivor_ids_df, PERSON),
        col("customer_id") == col("survivor_id"),
    )
    id_columns = {
        "old_customer_id": col("customer_id"),
        "customer_id": coalesce("survivor_id", "customer_id"),
    }
    all_customers_df = ParquetPart.combined([survivors_part, duplicates_part]).read(
        spark
    )
    remapped_df = lookup_join(
        shop["shop_orders"], all_customers_df, "customer_id", "left"
    ).withColumns(id_columns)
    orders_part = store.write(
        "shop_orders",
        remapped_df.select(*SHOP_ORDERS.columns, "old_customer_id", PERSON),
    )
    store.publish(
        Replace("customers", survivors_part.narrowed(CUSTOMERS.columns)),
        Replace("shop_orders", orders_part.narrowed(SHOP_ORDERS.columns)),
        Replace("merged_customers", duplicates_part),
    )
    is_changed = col("customer_id") != col("old_customer_id")
    return orders_part.read(spark).select(
        "order_id",
        "old_customer_id",
        "customer_id",
        PERSON,
        is_changed.alias("changed"),
    )
