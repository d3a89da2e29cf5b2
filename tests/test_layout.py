"""Check that lookups and small incremental batches scan only a small fraction of the historical data."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    explode,
    format_string,
    lit,
    make_timestamp_ntz,
    sequence,
)

from tests.support import (
    assert_matches_definition,
    at,
    items_of,
    collect_sorted_rows,
    write_shop,
    write_table,
)
from tillhouse import Shop, Store
from tillhouse.plans.layout import (
    READ_SHARES,
    Lookups,
    count_scanned_rows,
    warehouse_layout,
)
from tillhouse.reports.revenue import state_monthly_revenue
from tillhouse.sources import layouts
from tillhouse.sources.store import ParquetPart
from tillhouse.streaming import Feed, orders, pairs, stock

HISTORY_SIZE = 30_000


def test_lookups_return_correct_rows_with_data_skipping(spark, odd_shop, output_dir):
    shop = Shop.open(spark, odd_shop)
    id_col = col("id")
    synthetic_columns = {
        "product_id": format_string("p%04d", id_col % 1999),
        "seller_id": (id_col % 2).cast("string"),
        "shipping_limit_date": make_timestamp_ntz(
            lit(2024), id_col % 6 + 1, *map(lit, (1, 0, 0, 0))
        ),
    }
    items_df = (
        shop["order_items"]
        .limit(1)
        .withColumn("id", explode(sequence(lit(1), lit(240_000))))
    )
    shop = shop.with_tables(
        order_items=items_df.withColumns(synthetic_columns).drop("id")
    )
    assert collect_sorted_rows(
        warehouse_layout(spark, shop, output_dir)
    ) == collect_sorted_rows(warehouse_layout(spark, shop, output_dir))

    optimized = Lookups(Shop.open(spark, output_dir))
    baseline = Lookups(shop)
    march = datetime(2024, 3, 1), datetime(2024, 4, 1)
    for query in [
        ("order_items", "p0007", *march),
        ("order_reviews", 1),
        ("shop_orders", None, datetime(2024, 12, 9)),
    ]:
        assert (
            collect_sorted_rows(optimized.rows(*query))
            == collect_sorted_rows(baseline.rows(*query))
            != []
        )
    assert collect_sorted_rows(optimized.items_of("p0007", "1")) == collect_sorted_rows(
        baseline.items_of("p0007", "1")
    )
    assert (
        20
        <= count_scanned_rows(optimized.rows("order_items", "p0007", *march))
        <= 2 * layouts.PAGE_ROWS
    )

    scan_metrics_df = (
        Store(spark, output_dir).read(READ_SHARES).filter("table_name = 'order_items'")
    )
    scan_ratios = dict(collect_sorted_rows(scan_metrics_df, "lookup_by", "share_read"))
    assert (
        scan_ratios.pop("month") == pytest.approx(1 / 6)
        and len(scan_ratios) == 3
        and max(scan_ratios.values()) <= 0.05
    )


def test_revenue_year_filter_prunes_partitions(spark, sample_shop, output_dir):
    warehouse_layout(spark, sample_shop, output_dir)
    partitioned_shop = Shop.open(spark, output_dir).with_tables(
        customers=Shop.open(spark, sample_shop)["customers"]
    )
    revenue_df = state_monthly_revenue(spark, partitioned_shop, year=2023)
    scanned_partitions = {
        Path(file).parent.name
        for file in revenue_df.inputFiles()
        if "shop_orders" in file
    }
    assert scanned_partitions == {f"month=2023-{month:02d}" for month in range(1, 13)}
    assert collect_sorted_rows(revenue_df) == collect_sorted_rows(
        state_monthly_revenue(spark, sample_shop, year=2023)
    )


def request(number: int) -> dict:
    foreign_keys = {
        name: f"k{number % HISTORY_SIZE}"
        for name in ("product_id", "customer_id", "seller_id")
    }
    timestamps = dict.fromkeys(["requested_at", "received_at"], at(number / 1000))
    return {
        "request_id": number,
        "request_type": "ORDER",
        "price": 1,
        "freight_value": 1,
        **foreign_keys,
        **timestamps,
    }


def order_record(number: int) -> dict:
    text = f"k{number % HISTORY_SIZE},c,{'shipped' if number < HISTORY_SIZE else 'delivered'},{at(0)},,,,{at(9)}"
    return {
        "record_id": number,
        "target_table": "shop_orders",
        "record_no": 2,
        "record_text": text,
    }


def review(number: int) -> dict:
    return {
        "review_id": f"r{number}",
        "order_id": f"k{number % HISTORY_SIZE}",
        "review_score": 1,
    }


def item(number: int) -> dict:
    product = f"p{number % 5000}" if number < HISTORY_SIZE else "new"
    return {
        "order_id": f"k{number % HISTORY_SIZE // 2}",
        "order_item_id": number,
        "product_id": product,
    }


@contextmanager
def opened_for_publishing() -> Iterator[dict[Path, int]]:
    """Record the row count of each stored or source table file passed to Spark, up to the block's last publish."""
    original_read = ParquetPart.read
    original_publish = Store.publish
    paths = []
    row_counts = {}

    def read_spy(part: ParquetPart, spark):
        paths.extend(map(Path, part.paths))
        return original_read(part, spark)

    def publish_spy(*args, **kwargs) -> None:
        original_publish(*args, **kwargs)
        files = [
            file
            for path in paths
            for file in ([path] if path.is_file() else path.glob("*.parquet"))
        ]
        row_counts.update({file: pq.read_metadata(file).num_rows for file in files})

    with mock.patch.object(ParquetPart, "read", read_spy), mock.patch.object(
        Store, "publish", publish_spy
    ):
        yield row_counts


@pytest.mark.parametrize(
    ("job", "table", "make", "name"),
    [
        (
            stock.stream_inventory_health,
            "stock_requests",
            request,
            "stream_inventory_health",
        ),
        (orders.stream_order_status_mix, "csv_records", order_record, None),
        (
            orders.stream_negative_review_alerts,
            "order_reviews",
            review,
            "negative_review_alerts",
        ),
        (pairs.stream_pair_counts, "order_items", item, "pair_counts"),
    ],
)
def test_small_batch_scans_fraction_of_history(
    spark, tmp_path, output_dir, monkeypatch, job, table, make, name
):
    monkeypatch.setattr(layouts, "BUCKET_BYTES", 2000)
    monkeypatch.setattr(layouts, "MAX_BUCKETS", 32)
    keys = [f"k{number}" for number in range(HISTORY_SIZE)]
    rows = [make(number) for number in range(HISTORY_SIZE + 2)]
    base_tables = {
        "customers": [{"customer_id": key} for key in keys],
        "sellers": [{"seller_id": key} for key in keys],
        "inventory": [
            {"product_id": key, "stock_qty": 3, "safety_stock": 1} for key in keys
        ],
        "shop_orders": [{"order_id": key} for key in keys],
        "order_items": items_of(dict.fromkeys(keys, "a")),
    }
    shop_dir = write_shop(tmp_path / "shop", **{**base_tables, table: rows})
    inbox = tmp_path / "inbox"
    feed = Feed(inbox=str(inbox), is_final=True)
    write_table(inbox / "history.parquet", table, rows[:HISTORY_SIZE])
    job(spark, shop_dir, output_dir, feed)

    write_table(inbox / "batch.parquet", table, rows[HISTORY_SIZE:])
    with opened_for_publishing() as row_counts:
        result_df = job(spark, shop_dir, output_dir, feed)
    # Exclude stock_moves: processed requests are pruned by the timestamp statistics in the Parquet footers instead.
    assert (
        0
        < sum(
            count
            for file, count in row_counts.items()
            if "stock_moves" not in file.parts
        )
        < HISTORY_SIZE / 3
    )
    if name:
        assert_matches_definition(result_df, shop_dir, name)
    else:
        assert collect_sorted_rows(result_df) == [
            ("delivered", 2, 2),
            ("shipped", HISTORY_SIZE - 2, HISTORY_SIZE - 2),
        ]
