"""Streaming results match batch results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest

from tests import brute_force
from tests.support import (
    assert_matches_definition,
    at,
    crash_when_publishing,
    sort_rows,
    items_of,
    read_table,
    read_tables,
    collect_sorted_rows,
    write_shop,
    write_table,
)
from tillhouse import Store
from tillhouse.inventory.book import STOCK
from tillhouse.inventory.postings import inventory_close
from tillhouse.streaming import Feed, orders, pairs, requests, stock
from tillhouse.streaming.feed import Stream


def write_to_inbox(inbox: Path, table: str, rows: list[dict], files: int = 1) -> None:
    """Split the rows across ``files`` new inbox files, with increasing mtimes so Spark reads them in order."""
    for i in range(files):
        file_index = len(list(inbox.glob("*.parquet")))
        path = inbox / f"{file_index}.parquet"
        write_table(
            path, table, rows[i * len(rows) // files : (i + 1) * len(rows) // files]
        )
        os.utime(path, (1_700_000_000 + file_index,) * 2)


def create_shuffled_feed(source_dir: str, table: str, inbox: Path) -> Feed:
    rows = read_table(source_dir, table)
    random.Random(2).shuffle(rows)
    write_to_inbox(inbox, table, rows, files=3)
    return Feed(inbox=str(inbox), files_per_batch=1)


def run_with_two_crashes(job, *args):
    """Crash the job just after a publish (forcing a batch replay) and just before one, then run it to completion."""
    original_publish = Stream._publish

    def publish_then_crash(*publish_args) -> None:
        original_publish(*publish_args)
        raise OSError("simulated crash")

    with mock.patch.object(Stream, "_publish", publish_then_crash), pytest.raises(
        Exception, match="simulated crash"
    ):
        job(*args)
    with crash_when_publishing(1):
        job(*args)
    return job(*args)


@pytest.mark.parametrize(
    ("job", "table", "name"),
    [
        (requests.stream_request_intake, "stock_requests", "stream_request_intake"),
        (
            requests.stream_daily_order_demand,
            "stock_requests",
            "stream_daily_order_demand",
        ),
        (
            orders.stream_negative_review_alerts,
            "order_reviews",
            "negative_review_alerts",
        ),
        (pairs.stream_pair_counts, "order_items", "pair_counts"),
    ],
)
def test_results_are_independent_of_arrival_order_and_crashes(
    spark, odd_shop, small_baskets, tmp_path, output_dir, job, table, name
):
    feed = create_shuffled_feed(odd_shop, table, tmp_path / "inbox")
    assert_matches_definition(
        run_with_two_crashes(job, spark, odd_shop, output_dir, feed), odd_shop, name
    )


def test_intake_stores_each_request_once(spark, odd_shop, output_dir):
    requests.stream_request_intake(spark, odd_shop, output_dir)
    delays = {
        row["request_id"]: row["received_at"] - row["requested_at"]
        for row in read_table(odd_shop, "stock_requests")
    }
    for table, is_late in [(requests.CLEAN, False), (requests.LATE, True)]:
        expected = sorted(
            (request_id,)
            for request_id, delay in delays.items()
            if (delay > timedelta(hours=24)) == is_late
        )
        assert (
            collect_sorted_rows(Store(spark, output_dir).read(table), "request_id")
            == expected
        )


def test_demand_includes_file_arriving_months_late(
    spark, empty_shop, tmp_path, output_dir
):
    order = {"request_type": "ORDER", "price": 10, "freight_value": 1}
    new, old = (
        {**order, "request_id": hour, "requested_at": at(hour), "received_at": at(hour)}
        for hour in (2000, 0)
    )
    write_to_inbox(tmp_path / "inbox", "stock_requests", [new, new, old, old], files=4)
    feed = Feed(inbox=str(tmp_path / "inbox"), files_per_batch=1)
    demand = requests.stream_daily_order_demand(spark, empty_shop, output_dir, feed)
    assert collect_sorted_rows(demand) == [
        (at(0).date(), None, 1, 11),
        (at(2000).date(), None, 1, 11),
    ]


def expected_status_mix(source_dir: str) -> list[tuple]:
    tables = read_tables(source_dir)
    latest_orders = brute_force.get_latest_valid_orders(tables)
    current_orders = {
        **{row["order_id"]: row for row in tables["shop_orders"]},
        **latest_orders,
    }
    streamed_counts = Counter(row["order_status"] for row in latest_orders.values())
    return sort_rows(
        (status, n, streamed_counts[status])
        for status, n in Counter(
            r["order_status"] for r in current_orders.values()
        ).items()
    )


def test_status_mix(spark, sample_shop):
    assert collect_sorted_rows(
        orders.stream_order_status_mix(spark, sample_shop)
    ) == expected_status_mix(sample_shop)


def test_status_mix_with_out_of_order_input_and_crashes(
    spark, odd_shop, tmp_path, output_dir
):
    feed = create_shuffled_feed(odd_shop, "csv_records", tmp_path / "inbox")
    status_mix = run_with_two_crashes(
        orders.stream_order_status_mix, spark, odd_shop, output_dir, feed
    )
    assert collect_sorted_rows(status_mix) == expected_status_mix(odd_shop)


def test_replay_resumes_after_crashes(spark, odd_shop, output_dir):
    demand = run_with_two_crashes(
        requests.stream_daily_order_demand,
        spark,
        odd_shop,
        output_dir,
        Feed(replay_batches=3),
    )
    assert_matches_definition(demand, odd_shop, "stream_daily_order_demand")


def test_live_stock_with_crashes_matches_replay(spark, odd_shop, tmp_path, output_dir):
    inbox = tmp_path / "inbox"
    write_to_inbox(
        inbox,
        "stock_requests",
        sorted(
            read_table(odd_shop, "stock_requests"), key=lambda row: row["received_at"]
        ),
        4,
    )
    feed = Feed(inbox=str(inbox), files_per_batch=1, is_final=True)
    run_with_two_crashes(stock.stream_stock_ledger, spark, odd_shop, output_dir, feed)
    for job in (
        stock.stream_stock_ledger,
        stock.stream_low_stock_alerts,
        stock.stream_inventory_health,
    ):
        assert_matches_definition(
            job(spark, odd_shop, output_dir, feed), odd_shop, job.__name__
        )


def test_buffers_requests_for_one_day_to_reorder_them(spark, tmp_path, output_dir):
    source_dir = write_shop(
        tmp_path / "shop",
        inventory=[{"product_id": "a", "stock_qty": 0, "safety_stock": 1}],
    )
    inbox = tmp_path / "inbox"

    def process_batch(*rows: tuple, is_final: bool = False) -> list[tuple]:
        columns = ("request_id", "requested_at", "received_at", "quantity")
        records = [
            dict(zip(columns, (request_id, at(requested), at(received), qty)))
            for request_id, requested, received, qty in rows
        ]
        write_to_inbox(
            inbox,
            "stock_requests",
            [{**row, "request_type": "ADJUST", "product_id": "a"} for row in records],
        )
        ledger = stock.stream_stock_ledger(
            spark, source_dir, output_dir, Feed(inbox=str(inbox), is_final=is_final)
        )
        return collect_sorted_rows(ledger, "change_no", "request_id", "new_stock")

    assert process_batch((1, 10, 10, -3)) == []
    assert process_batch((2, 5, 29, 5), (3, 0, 30, 100), (4, 40, 40, 7)) == [
        (1, 2, 5),
        (2, 1, 2),
    ]
    store = Store(spark, output_dir)
    assert collect_sorted_rows(store.read(stock.BOARD)) == [("Warning", 1, 2)]

    assert process_batch(
        (2, 5, 29, 5), (3, 0, 30, 100), (5, 6, 7, 50), is_final=True
    ) == [(1, 2, 5), (2, 1, 2), (3, 4, 9)]
    store = Store(spark, output_dir)
    assert collect_sorted_rows(
        store.read(stock.SET_ASIDE), "request_id", "set_aside_as"
    ) == [(3, "late"), (5, "out_of_order")]
    assert collect_sorted_rows(store.read(STOCK), "stock_qty") == [(9,)]


def test_stream_skips_requests_already_posted_by_batch_job(spark, tmp_path, output_dir):
    restock = {"request_type": "RESTOCK", "product_id": "a", "quantity": 5}
    source_dir = write_shop(
        tmp_path / "shop",
        inventory=[{"product_id": "a", "stock_qty": 0, "safety_stock": 1}],
        stock_requests=[
            {
                **restock,
                "request_id": hour,
                "requested_at": at(hour),
                "received_at": at(hour),
            }
            for hour in (1, 100)
        ],
    )
    inventory_close(spark, source_dir, output_dir, until="2025-01-02")
    ledger = stock.stream_stock_ledger(
        spark, source_dir, output_dir, Feed(replay_batches=1)
    )
    assert collect_sorted_rows(ledger, "request_id", "new_stock") == [(1, 5), (100, 10)]


def test_future_timestamps_do_not_block_stream_and_out_of_order_requests_can_be_posted(
    spark, tmp_path, output_dir
):
    source_dir = write_shop(
        tmp_path / "shop",
        inventory=[{"product_id": "a", "stock_qty": 0, "safety_stock": 1}],
    )
    restock = {"request_type": "RESTOCK", "product_id": "a", "quantity": 1}
    year_hours = 365 * 24
    # The bad timestamps are synthetic. Each tuple is (request ID, hour requested, hour received).
    for batch in [
        [(1, 50, 50), (2, 51, year_hours), (3, year_hours, year_hours)],
        [(4, 52, 52), (5, 100, 100)],
        [(6, 1, 1)],
    ]:
        rows = [
            dict(
                restock,
                request_id=n,
                requested_at=at(requested),
                received_at=at(received),
            )
            for n, requested, received in batch
        ]
        write_to_inbox(tmp_path / "inbox", "stock_requests", rows)
    feed = Feed(inbox=str(tmp_path / "inbox"), files_per_batch=1)
    assert collect_sorted_rows(
        stock.stream_stock_ledger(spark, source_dir, output_dir, feed), "request_id"
    ) == [(1,), (4,)]
    ledger = stock.stream_stock_ledger(
        spark, source_dir, output_dir, feed, post_overtaken=True
    )
    assert collect_sorted_rows(ledger, "change_no", "request_id") == [
        (1, 1),
        (2, 4),
        (3, 6),
    ]
    assert collect_sorted_rows(
        Store(spark, output_dir).read(stock.SET_ASIDE), "request_id", "set_aside_as"
    ) == [(2, "late")]


def test_pair_counts_are_exact_after_each_batch_with_large_orders(
    spark, empty_shop, tmp_path, output_dir
):
    large_basket = ["a", "b", *[f"filler {i}" for i in range(255)]]
    batches = [
        {**{f"o{n}": "ab" for n in range(4)}, "wide": large_basket[:100]},
        {"wide": large_basket},
        {"wider": large_basket, "alone": "a"},
    ]
    for baskets in batches:
        write_to_inbox(tmp_path / "inbox", "order_items", items_of(baskets))
    original_publish, snapshots = Stream._publish, []

    def publish_and_snapshot(*publish_args) -> None:
        original_publish(*publish_args)
        snapshots.append(
            collect_sorted_rows(Store(spark, output_dir).read(pairs.FREQUENT_PAIRS))
        )

    feed = Feed(inbox=str(tmp_path / "inbox"), files_per_batch=1)
    with mock.patch.object(Stream, "_publish", publish_and_snapshot):
        pairs.stream_pair_counts(spark, empty_shop, output_dir, feed)
    assert snapshots == [
        [("a", "b", 5, 5, 5)],
        [("a", "b", 5, 5, 5)],
        [("a", "b", 6, 7, 6)],
    ]
    assert pairs.stream_pair_counts(
        spark, empty_shop, output_dir, feed, min_orders=7
    ).isEmpty()
