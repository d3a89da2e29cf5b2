"""Maintain live stock levels from the request stream.

Requests must be applied in event-time order, but can arrive up to a day out of order. Each request is buffered
until stream time is a day past it, and is then posted to the stock ledger as it would be in a batch job.
Pending requests are stored in a table because keyed streaming state would put all requests for a hot
product into a single task and state row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial
from operator import methodcaller

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, to_date

from tillhouse.functions.dates import moment
from tillhouse.inventory.alerts import STOCK_ALERTS
from tillhouse.inventory.book import LOG, STOCK, Posting, StockLedger
from tillhouse.inventory.reports import stock_status
from tillhouse.operators.frames import union_all
from tillhouse.schema import STOCK_REQUESTS
from tillhouse.sources.layouts import HashBucketLayout
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.store import Append, Change, Replace, Store
from tillhouse.streaming.feed import Feed, BatchUpdate, Stream, refresh_lookup_table
from tillhouse.streaming.requests import GRACE_DAYS, is_late

WAITING = "waiting_requests"
SET_ASIDE = "set_aside_requests"
BOARD = "stock_health"
LATE, OUT_OF_ORDER = "late", "out_of_order"
# After a longer gap than this, arrival times are trusted only once two consecutive batches fall entirely past the gap.
MAX_ARRIVAL_GAP = timedelta(days=7)

# Customer and seller lookup tables, mapped to their join keys.
_PARTY_KEYS = {"customers": "customer_id", "sellers": "seller_id"}
# Marker keys for the watermark (all earlier requests have been posted) and the previous batch's earliest arrival.
_POSTED_UNTIL = "posted_until"
_LAST_EARLIEST = "last_earliest_arrival"


def _get_marker_timestamp(
    store: Store, marker_key: str, default: datetime = datetime.min
) -> datetime:
    return (
        datetime.fromisoformat(store.marks[marker_key])
        if marker_key in store.marks
        else default
    )


def _is_requested_before(cutoff: datetime) -> Column:
    return col("requested_at") < moment(cutoff.isoformat())


def _get_exclusive_end_time(requests: DataFrame) -> datetime | None:
    max_requested_at = requests.agg(F.max("requested_at")).first()[0]
    return max_requested_at and max_requested_at + timedelta.resolution


def _update_stock_health(store: Store, posting: Posting) -> Replace:
    """Apply the posted products' stock deltas to the health summary, or recompute it if another job has posted."""

    def build_health_deltas(stock: DataFrame, sign: int) -> DataFrame:
        units = (col("stock_qty") * sign).alias("total_stock")
        return stock.select(stock_status(), lit(sign).alias("product_count"), units)

    if store.changed_in(BOARD) < store.changed_in(STOCK):
        counts = build_health_deltas(store.preview(posting.stock), 1)
    else:
        previous_stock = (
            posting.applied.read(store.spark)
            .select("product_id", "stock_qty", "safety_stock")
            .distinct()
        )
        counts = union_all(
            [
                store.read(BOARD),
                build_health_deltas(posting.stock.rows, 1),
                build_health_deltas(previous_stock, -1),
            ]
        )
    agg_exprs = [F.sum(name).alias(name) for name in ("product_count", "total_stock")]
    return Replace(
        BOARD,
        counts.groupBy("stock_status").agg(*agg_exprs).filter(col("product_count") > 0),
    )


def _post(book: StockLedger, requests: DataFrame) -> list[Change]:
    lookup_tables = {
        table: book.store.read_for(f"known_{table}", requests) for table in _PARTY_KEYS
    }
    posting = book.prepare(
        requests, parties=Shop(book.store.spark, tables=lookup_tables)
    )
    return [*posting.changes, _update_stock_health(book.store, posting)]


def _post_pending_requests(
    book: StockLedger, pending: DataFrame, cutoff: datetime
) -> BatchUpdate:
    """Post the pending requests made before ``cutoff``.

    A batch job may already have posted some to the same ledger. Only files past the watermark need to be checked.
    """
    watermark = _get_marker_timestamp(book.store, _POSTED_UNTIL)
    cutoff = max(cutoff, watermark)
    ready_requests = pending.filter(_is_requested_before(cutoff))
    if book.has_postings:
        ready_requests = ready_requests.join(
            book.decided().filter(~_is_requested_before(watermark)),
            "request_id",
            "left_anti",
        )
    pending_change = Replace(
        WAITING, pending.filter(~_is_requested_before(cutoff)).distinct()
    )
    return BatchUpdate(
        [*_post(book, ready_requests), pending_change],
        {_POSTED_UNTIL: cutoff.isoformat()},
    )


def _compute_stream_time(store: Store, arrivals: Sequence[datetime]) -> datetime:
    """Compute stream time from a batch's ascending arrival times, ignoring isolated far-future timestamps."""
    stream_time = _get_marker_timestamp(store, _POSTED_UNTIL) + timedelta(
        days=GRACE_DAYS
    )
    if arrivals:
        stream_time = max(
            stream_time,
            min(arrivals[0], _get_marker_timestamp(store, _LAST_EARLIEST, arrivals[0])),
        )
    for arrival in arrivals:
        if arrival - stream_time <= MAX_ARRIVAL_GAP:
            stream_time = max(stream_time, arrival)
    return stream_time


def _process_batch(
    book: StockLedger, last_arrival: datetime | None, batch: DataFrame
) -> BatchUpdate:
    """Quarantine late and out-of-order requests and buffer the rest until due. Flush once ``last_arrival`` is seen."""
    store = book.store
    # An on-time request behind the watermark is either from an out-of-order file or a duplicate.
    is_behind_watermark = _is_requested_before(
        _get_marker_timestamp(store, _POSTED_UNTIL)
    )
    on_time = batch.filter(~is_late())
    daily_stats = (
        on_time.groupBy(to_date("received_at"))
        .agg(F.max("received_at"), bool_or(is_behind_watermark))
        .collect()
    )
    arrivals = sorted(max_received_at for _, max_received_at, _ in daily_stats)
    quarantined = batch.filter(is_late()).withColumn("set_aside_as", lit(LATE))
    if any(behind_watermark for _, _, behind_watermark in daily_stats):
        out_of_order = book.undecided(on_time.filter(is_behind_watermark)).withColumn(
            "set_aside_as", lit(OUT_OF_ORDER)
        )
        quarantined = quarantined.unionByName(out_of_order)
    quarantine_change = Append(
        SET_ASIDE,
        store.unseen(quarantined.distinct(), SET_ASIDE, ["request_id"]),
        HashBucketLayout("request_id"),
    )

    pending = union_all(
        [
            on_time.filter(~is_behind_watermark),
            *([store.read(WAITING)] if WAITING in store else []),
        ]
    )
    cutoff = (
        _get_exclusive_end_time(pending)
        if last_arrival in arrivals
        else _compute_stream_time(store, arrivals) - timedelta(days=GRACE_DAYS)
    )
    update = _post_pending_requests(book, pending, cutoff or datetime.min)
    arrival_marker = {_LAST_EARLIEST: arrivals[0].isoformat()} if arrivals else {}
    return BatchUpdate(
        [*update.changes, quarantine_change], {**update.marks, **arrival_marker}
    )


def _post_out_of_order_requests(book: StockLedger) -> None:
    """Post the on-time requests that were quarantined as out of order, after all existing ledger entries."""
    quarantined = book.store.read(SET_ASIDE)
    is_out_of_order = col("set_aside_as") == OUT_OF_ORDER
    out_of_order = book.undecided(
        quarantined.filter(is_out_of_order).drop("set_aside_as")
    )
    book.store.publish(
        *_post(book, out_of_order),
        Replace(SET_ASIDE, quarantined.filter(~is_out_of_order)),
    )


def run_stock_stream(
    spark: SparkSession,
    source: Source,
    output_dir: str | None,
    feed: Feed,
    post_overtaken: bool = False,
) -> Store:
    """Stream requests into the stock ledger, maintaining the quarantine table and stock health summary.

    When the feed ends, any remaining pending requests are also posted.
    """
    book = StockLedger.for_job(spark, source, output_dir)
    shop, store = book.shop, book.store
    for table, join_key in _PARTY_KEYS.items():
        refresh_lookup_table(
            shop, store, f"known_{table}", table, methodcaller("select", join_key)
        )
    if post_overtaken and SET_ASIDE in store:
        _post_out_of_order_requests(book)
    last_arrival = None
    if not feed.inbox:
        last_arrival = (
            shop[STOCK_REQUESTS.name]
            .filter(~is_late())
            .agg(F.max("received_at"))
            .first()[0]
        )
    Stream(
        "stock",
        STOCK_REQUESTS,
        "received_at",
        partial(_process_batch, book, last_arrival),
    ).run(shop, store, feed)
    pending = store.read(WAITING)
    if feed.has_end and (cutoff := _get_exclusive_end_time(pending)):
        update = _post_pending_requests(book, pending, cutoff)
        store.publish(*update.changes, **update.marks)
    return store


def stream_stock_ledger(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    feed: Feed = Feed(),
    post_overtaken: bool = False,
) -> DataFrame:
    """Run the stock stream and return every applied change with the resulting stock level.

    If ``post_overtaken`` is set, first post the requests that earlier runs quarantined as out of order.
    """
    log = run_stock_stream(spark, source, output_dir, feed, post_overtaken).read(LOG)
    changes = log.filter(col("change_no").isNotNull())
    return changes.select(
        "product_id",
        "change_no",
        "request_id",
        "request_type",
        "change_qty",
        "new_stock",
    )


def stream_low_stock_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Run the stock stream and return alerts for requests that reduced stock to the safety stock threshold."""
    alerts = (
        run_stock_stream(spark, source, output_dir, feed)
        .read(STOCK_ALERTS)
        .filter(col("request_id").isNotNull())
    )
    return alerts.select("request_id", "product_id", "created_at", "alert_msg")


def stream_inventory_health(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Run the stock stream and return the product count and total units per stock status."""
    return run_stock_stream(spark, source, output_dir, feed).read(BOARD)
