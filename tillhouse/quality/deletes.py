"""Delete rows while preserving referential integrity, following the schema's ``on_delete`` rules.

Each job publishes the tables it changes. Pass a warehouse as both source and ``output_dir`` to update it in place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when

from tillhouse.functions.arithmetic import money_sum, coalesce_zero
from tillhouse.inventory.alerts import REVIEW_ALERTS, STOCK_ALERTS
from tillhouse.inventory.book import LOG, STOCK_MOVES
from tillhouse.operators.frames import Keys, to_key_df, union_all
from tillhouse.operators.joins import flag_matches, lookup_join
from tillhouse.schema import PRODUCT_ALERTS, TABLES, OnDelete
from tillhouse.session import materialize
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.store import Replace, Store

REFUSED_DELETES = "refused_deletes"
# Derived tables that product deletes cascade to, if they exist in the shop.
PRODUCT_RECORDS = (LOG, STOCK_MOVES, STOCK_ALERTS, REVIEW_ALERTS, PRODUCT_ALERTS.name)


@dataclass(frozen=True)
class Deletion:
    """Result of a delete: ``listed`` holds the requested keys that existed, and ``store`` holds the updated tables."""

    listed: DataFrame
    store: Store


def _child_tables(shop: Shop, parent: str, rule: OnDelete) -> list[str]:
    children = [
        table.name
        for table in TABLES.values()
        for fk in table.links
        if (fk.parent, fk.on_delete) == (parent, rule)
    ]
    if (parent, rule) == ("products", OnDelete.CASCADE):
        children += [name for name in PRODUCT_RECORDS if name in shop]
    return children


def _aggregate_per_key(df: DataFrame, keys_df: DataFrame, *agg_exprs) -> DataFrame:
    return (
        lookup_join(df, keys_df, keys_df.columns, "left_semi")
        .groupBy(*keys_df.columns)
        .agg(*agg_exprs)
    )


def delete_rows(
    spark: SparkSession,
    source: Source,
    table: str,
    keys: Keys,
    output_dir: str | None = None,
) -> Deletion:
    """Delete the rows of ``table`` that match ``keys``, and publish it together with the affected child tables.

    Keys still referenced by a RESTRICT foreign key are rejected without blocking the other deletes. Rejected keys
    are published with their reason in ``refused_deletes``.
    """
    shop = Shop.open(spark, source)
    (key,) = TABLES[table].key
    matched_keys_df = materialize(
        shop[table].select(key).join(to_key_df(spark, keys, key), key, "left_semi")
    )
    store = Store.for_job(spark, output_dir, "delete")
    changes, delete_keys_df = [], matched_keys_df

    blocking_count = count("*").alias("blocking_rows")
    blocked_key_dfs = [
        _aggregate_per_key(shop[child], matched_keys_df, blocking_count).withColumn(
            "reason", lit(f"named in {child}")
        )
        for child in _child_tables(shop, table, OnDelete.RESTRICT)
    ]
    if blocked_key_dfs:
        rejected_part = store.write(REFUSED_DELETES, union_all(blocked_key_dfs))
        changes.append(Replace(REFUSED_DELETES, rejected_part))
        delete_keys_df = matched_keys_df.join(
            rejected_part.read(spark), key, "left_anti"
        )
    for name in [table, *_child_tables(shop, table, OnDelete.CASCADE)]:
        df = shop[name]
        changes.append(
            Replace(
                name,
                lookup_join(df, delete_keys_df, key, "left_anti").select(*df.columns),
            )
        )
    for name in _child_tables(shop, table, OnDelete.SET_NULL):
        df = shop[name]
        nullified_df = flag_matches(df, delete_keys_df, "bereft").withColumn(
            key, when(~col("bereft"), col(key))
        )
        changes.append(Replace(name, nullified_df.select(*df.columns)))
    store.publish(*changes)
    return Deletion(matched_keys_df, store)


def purge_canceled_orders(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Delete canceled orders, cascading to their items and reviews.

    Returns each order's deleted item and review counts, and the count and total of its remaining payments.
    """
    shop = Shop.open(spark, source)
    canceled_df = shop["shop_orders"].filter(col("order_status") == "canceled")
    deleted_keys_df = report_df = delete_rows(
        spark, shop, "shop_orders", canceled_df, output_dir
    ).listed
    aggregations = {
        "order_items": [count("*").alias("items_deleted")],
        "order_reviews": [count("*").alias("reviews_deleted")],
        "order_payments": [
            count("*").alias("payments_left"),
            money_sum("payment_value").alias("amount_left"),
        ],
    }
    for table, agg_exprs in aggregations.items():
        report_df = report_df.join(
            _aggregate_per_key(shop[table], deleted_keys_df, *agg_exprs),
            "order_id",
            "left",
        )
    return report_df.select(
        "order_id", *[coalesce_zero(name).alias(name) for name in report_df.columns[1:]]
    )


def retire_sold_out_products(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    products: Keys | None = None,
) -> DataFrame:
    """Delete ``products`` (by default, those sold out) and their inventory. Products with order history are kept."""
    shop = Shop.open(spark, source)
    if products is None:
        products = shop["inventory"].filter(col("stock_qty") == 0)
    matched_keys_df = delete_rows(spark, shop, "products", products, output_dir).listed
    order_counts_df = _aggregate_per_key(
        shop["order_items"],
        matched_keys_df,
        count("*").alias("items"),
        count_distinct("order_id").alias("orders"),
    )
    return matched_keys_df.join(order_counts_df, "product_id", "left").select(
        "product_id",
        when(col("items").isNull(), "deleted").otherwise("refused").alias("outcome"),
        coalesce_zero("items").alias("blocking_items"),
        coalesce_zero("orders").alias("blocking_orders"),
    )


def drop_categories(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    categories: Keys | None = None,
    english_prefix: str = "hobby_",
) -> DataFrame:
    """Delete ``categories`` by untranslated name, or by default those whose English name has ``english_prefix``.

    Their products are kept with a null category. Returns every product's old and new category.
    """
    shop = Shop.open(spark, source)
    if categories is None:
        has_prefix = col("product_category_name_english").startswith(english_prefix)
        categories = shop["category_translation"].filter(has_prefix)
    deleted_keys_df = delete_rows(
        spark, shop, "category_translation", categories, output_dir
    ).listed
    category = col("product_category_name")
    return flag_matches(shop["products"], deleted_keys_df, "changed").select(
        "product_id",
        category.alias("old_category"),
        when(~col("changed"), category).alias("new_category"),
        "changed",
    )
