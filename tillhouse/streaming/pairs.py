"""Incremental co-purchase counts from the order item stream.

Each batch reads and writes only data for the orders and products it affects. Small orders are stored as pair counts.
Once an order becomes large, it is stored as a product list instead to avoid quadratic pair expansion. The published
frequent pairs combine both representations and are exact after every batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, lit

from tillhouse.operators.baskets import (
    Baskets,
    mirror_pairs,
    large_basket_cooccurrences,
    explode_pairs,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import flag_matches, lookup_join, filter_by_batch_keys
from tillhouse.recommend.rules import (
    MIN_ORDERS,
    PAIR,
    basket_members,
    join_both_products,
)
from tillhouse.schema import ORDER_ITEMS
from tillhouse.session import run_in_parallel, materialize
from tillhouse.sources.layouts import HashBucketLayout
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.store import Append, Replace, Store, Upsert
from tillhouse.streaming.feed import Feed, BatchUpdate, Stream

MEMBERS = "order_products"
LARGE_MEMBERS = "large_order_products"
# Pair counts are stored in both directions so that a single key lookup finds all pairs for a product.
PAIR_TALLIES = "small_order_pair_tallies"
PRODUCT_COUNTS = "product_order_counts"
FREQUENT_PAIRS = "frequent_pairs"
_BASKET_ITEM_KEY = ("basket", "item")
_MIN_ORDERS_KEY = "frequent_pairs_min_orders"

# Reads the rows of a table that match a DataFrame of keys. The result may also include other rows.
Reader = Callable[[str, DataFrame], DataFrame]


def _apply_count_deltas(
    store: Store, table: str, key_cols: Sequence[str], deltas: DataFrame
) -> Upsert:
    counts = (
        deltas.groupBy(*key_cols)
        .agg(F.sum("count").alias("count"))
        .filter(col("count") != 0)
    )
    if table in store:
        existing_counts = store.read_for(table, deltas).join(
            counts, list(key_cols), "left_semi"
        )
        counts = (
            counts.unionByName(existing_counts)
            .groupBy(*key_cols)
            .agg(F.sum("count").alias("count"))
        )
    return Upsert(table, counts, key_cols)


def _find_frequent_pairs(
    products: DataFrame, read_table: Reader, min_orders: int
) -> DataFrame:
    """Return the exact frequent pairs containing any of ``products``, with each product's order count."""

    def read_matching_rows(table: str, keys: DataFrame) -> DataFrame:
        return filter_by_batch_keys(read_table(table, keys), keys, keys.columns)

    small_order_counts = read_matching_rows(PAIR_TALLIES, products.toDF("a"))
    pairs = small_order_counts.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b"), "count"
    ).distinct()
    large_orders = read_matching_rows(LARGE_MEMBERS, products).select("basket")
    if not large_orders.isEmpty():
        members = materialize(read_matching_rows(MEMBERS, large_orders))
        members_with_size = lookup_join(
            members,
            members.groupBy("basket").agg(count("*").alias("large_size")),
            "basket",
        )
        cooccurrences = large_basket_cooccurrences(members_with_size, pairs, min_orders)
        for side in "ab":
            cooccurrences = flag_matches(
                cooccurrences, products.toDF(side), f"wants_{side}"
            )
        large_order_pairs = cooccurrences.filter(
            col("wants_a") | col("wants_b")
        ).select("a", "b", lit(1).alias("count"))
        pairs = (
            pairs.unionByName(large_order_pairs)
            .groupBy("a", "b")
            .agg(F.sum("count").alias("count"))
        )
    frequent_pairs = pairs.filter(col("count") >= min_orders).toDF(
        *PAIR, "co_purchase_count"
    )
    order_counts = read_table(
        PRODUCT_COUNTS, frequent_pairs.select(explode(array(*PAIR)).alias("item"))
    ).toDF("product_id", "orders")
    return join_both_products(frequent_pairs, order_counts).select(
        *frequent_pairs.columns, "orders_a", "orders_b"
    )


def _update_pair_counts(
    store: Store, min_orders: int, members: DataFrame
) -> BatchUpdate:
    staged_members = store.write(
        MEMBERS, store.unseen(members.distinct(), MEMBERS, _BASKET_ITEM_KEY)
    )
    new_members = staged_members.read(store.spark)
    snapshots = [new_members]
    if MEMBERS in store:
        existing_members = filter_by_batch_keys(
            store.read_for(MEMBERS, new_members), new_members, "basket"
        )
        snapshots = [existing_members.unionByName(new_members), existing_members]
    baskets_after, *baskets_before = run_in_parallel(
        store.spark, Baskets.gather, snapshots
    )
    pair_deltas = union_all(
        explode_pairs(baskets.small).select("a", "b", lit(sign).alias("count"))
        for baskets, sign in zip([baskets_after, *baskets_before], [1, -1])
    )
    new_large_members = store.unseen(
        baskets_after.large_members.select(*_BASKET_ITEM_KEY),
        LARGE_MEMBERS,
        _BASKET_ITEM_KEY,
    )
    planned_changes = [
        _apply_count_deltas(
            store,
            PAIR_TALLIES,
            ["a", "b"],
            mirror_pairs(pair_deltas, "one", "other").toDF("a", "b", "count"),
        ),
        _apply_count_deltas(
            store,
            PRODUCT_COUNTS,
            ["item"],
            new_members.select("item", lit(1).alias("count")),
        ),
        Append(LARGE_MEMBERS, new_large_members, HashBucketLayout("item")),
        Append(MEMBERS, staged_members, HashBucketLayout("basket")),
    ]
    changes = {
        change.table: change
        for change in run_in_parallel(store.spark, store.written, planned_changes)
    }

    # A pair's counts change only when one of its products is added to an order, and they never decrease.
    affected_products = new_members.select("item").distinct()
    frequent_pairs = _find_frequent_pairs(
        affected_products,
        lambda table, keys: store.preview(changes[table], keys),
        min_orders,
    )
    return BatchUpdate(
        [*changes.values(), Upsert(FREQUENT_PAIRS, frequent_pairs, PAIR)],
        {_MIN_ORDERS_KEY: min_orders},
    )


def stream_pair_counts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    feed: Feed = Feed(),
    min_orders: int = MIN_ORDERS,
) -> DataFrame:
    """Publish frequent pairs with exact counts after each batch of order items, regardless of arrival order."""
    store = Store.for_job(spark, output_dir, "pair-counts")
    if store.marks.get(_MIN_ORDERS_KEY, min_orders) != min_orders:
        recomputed_pairs = _find_frequent_pairs(
            store.read(PRODUCT_COUNTS).select("item"), store.read_for, min_orders
        )
        store.publish(
            Replace(FREQUENT_PAIRS, recomputed_pairs), **{_MIN_ORDERS_KEY: min_orders}
        )
    process_batch = partial(_update_pair_counts, store, min_orders)
    stream = Stream(
        "items", ORDER_ITEMS, "shipping_limit_date", process_batch, basket_members
    )
    stream.run(Shop.open(spark, source), store, feed)
    return store.read(FREQUENT_PAIRS)
