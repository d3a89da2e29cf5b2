"""Check that a warehouse build shuffles little data and that hashing IDs to shrink shuffles preserves results."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import (
    col,
    lit,
    md5,
    pmod,
    raise_error,
    timestamp_seconds,
    xxhash64,
)

from tests.support import assert_matches_definition, write_shop
from tests.traffic import measure_shuffle_bytes
from tillhouse import Shop, Store
from tillhouse.loading.strict import validate_and_stage_tables
from tillhouse.reports.products import category_sales


def test_load_shuffles_full_item_rows_once_for_all_three_foreign_keys(
    spark, tmp_path, output_dir
):
    address = {"zip_code_prefix": "1", "city": "c", "state": "QB"}
    seller = {
        "seller_id": "s",
        **{f"seller_{name}": value for name, value in address.items()},
    }
    shop = Shop.open(
        spark,
        write_shop(tmp_path / "shop", sellers=[seller], products=[{"product_id": "p"}]),
    )

    def generate_id(cardinality: int):
        return md5((col("id") % cardinality).cast("string"))

    def scale_table(table: str, key: str):
        return (
            spark.range(500)
            .crossJoin(shop[table])
            .withColumn(key, generate_id(500))
            .drop("id")
        )

    amount = (pmod(xxhash64("id"), lit(10**9)) / 100).cast("decimal(10,2)")
    items_df = spark.range(0, 40_000, 1, 1).select(
        generate_id(40_000).alias("order_id"),
        lit(1).alias("order_item_id"),
        generate_id(499).alias("product_id"),
        generate_id(491).alias("seller_id"),
        timestamp_seconds("id").cast("timestamp_ntz").alias("shipping_limit_date"),
        amount.alias("price"),
        amount.alias("freight_value"),
    )
    shop = shop.with_tables(
        order_items=items_df,
        products=scale_table("products", "product_id"),
        sellers=scale_table("sellers", "seller_id"),
    )
    baseline_bytes = measure_shuffle_bytes(
        spark, tmp_path, items_df.repartition("order_id").toArrow
    )
    load_bytes = measure_shuffle_bytes(
        spark,
        tmp_path,
        lambda: validate_and_stage_tables(shop, Store(spark, output_dir)),
        broadcast="2k",
    )
    assert 0 < load_bytes < 1.6 * baseline_bytes


@pytest.mark.parametrize("clash", [False, True])
def test_ids_are_hashed_only_if_fingerprints_do_not_collide(
    spark, odd_shop, monkeypatch, clash
):
    if clash:
        monkeypatch.setattr(
            "tillhouse.operators.fingerprints.fingerprint",
            lambda column: xxhash64(column) % 3,
        )
    shop = Shop.open(spark, odd_shop)
    shop.expect_many_joins()
    assert dict(shop.short("order_id")["order_items"].dtypes)["order_id"] == (
        "string" if clash else "bigint"
    )
    assert_matches_definition(category_sales(spark, shop), odd_shop, "category_sales")


def test_unreadable_table_does_not_fail_unrelated_report(spark, odd_shop):
    shop = Shop.open(spark, odd_shop)
    unreadable_df = shop["order_reviews"].withColumn(
        "order_id", raise_error("disk on fire").cast("string")
    )
    shop = shop.with_tables(order_reviews=unreadable_df)
    shop.expect_many_joins()
    assert_matches_definition(category_sales(spark, shop), odd_shop, "category_sales")
