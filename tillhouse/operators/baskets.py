"""Frequent item pair mining that avoids generating every pair in a large basket.

Pairs in a small basket are generated within its row, which bounds the number of pairs per item. Large
baskets use a prefix filter (Chaudhuri, Ganti and Kaushik, 2006): two items that share at least
``min_count`` baskets also share one that is among neither item's ``min_count - 1`` largest. Those largest
baskets can therefore skip candidate generation. They are only probed for candidates found elsewhere, so
the counts stay exact, and even a basket containing the whole catalogue has a cost linear in its rows.

DataFrames here have ``basket`` and ``item`` columns of any orderable type, and pairs satisfy ``a`` < ``b``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join, many_to_many_join
from tillhouse.operators.ranking import top_per_key
from tillhouse.session import materialize

# Maximum number of distinct items in a small basket.
SMALL_BASKET = 256
# Baskets with more rows than this are treated as large up front, so they are never collected in a single task.
GATHERED_ROWS = 2048


@dataclass(frozen=True)
class Baskets:
    """Baskets packed into rows of ``basket``, ``items`` and ``large_size`` (null for small baskets).

    A small basket is one row. A large basket is sharded across rows to keep each array small.
    """

    packed: DataFrame
    count: int
    has_large: bool

    @classmethod
    def gather(cls, basket_items: DataFrame) -> Baskets:
        """Build baskets from ``basket`` and ``item`` rows, deduplicating the items within each basket."""
        sizes = basket_items.groupBy("basket").agg(F.count("*").alias("rows"))
        oversized = materialize(sizes.filter(col("rows") > GATHERED_ROWS))
        shard = pmod(xxhash64("item"), ceil(col("rows") / SMALL_BASKET))
        large_size = coalesce("rows", when(size("items") > SMALL_BASKET, size("items")))
        packed = materialize(
            lookup_join(basket_items, oversized, "basket", "left")
            .groupBy("basket", "rows", shard)
            .agg(sort_array(collect_set("item")).alias("items"))
            .select("basket", large_size.alias("large_size"), "items")
        )
        is_large = col("large_size").isNotNull()
        n_small, n_large = packed.agg(
            count_if(~is_large), count_distinct(when(is_large, col("basket")))
        ).first()
        return cls(packed, n_small + n_large, n_large > 0)

    @property
    def small(self) -> DataFrame:
        return self.packed.filter(col("large_size").isNull())

    @property
    def large_members(self) -> DataFrame:
        large_baskets = self.packed.filter(col("large_size").isNotNull())
        return large_baskets.select(
            "basket", "large_size", explode("items").alias("item")
        )

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with the ``count`` of baskets that contain it."""
        return (
            self.packed.select(explode("items").alias("item")).groupBy("item").count()
        )

    def meetings(self, min_count: int) -> DataFrame:
        """Return distinct ``(basket, a, b)`` co-occurrences, complete for pairs in at least ``min_count`` baskets.

        Items in fewer baskets can't be part of a frequent pair, so they are pruned before pairs are generated.
        """
        frequent_items = (
            self.item_counts().filter(col("count") >= min_count).select("item")
        )
        eligible_baskets = self.packed.filter(
            (size("items") > 1) | col("large_size").isNotNull()
        )
        exploded = eligible_baskets.select(
            "basket", "large_size", explode("items").alias("item")
        )
        exploded = lookup_join(exploded, frequent_items, "item", "left_semi")
        is_small = col("large_size").isNull()
        repacked = (
            exploded.filter(is_small)
            .groupBy("basket")
            .agg(sort_array(collect_list("item")).alias("items"))
        )
        pairs = explode_pairs(repacked)
        if not self.has_large:
            return pairs
        return pairs.unionByName(
            large_basket_cooccurrences(
                materialize(exploded.filter(~is_small)), pairs, min_count
            )
        )

    def frequent_pairs(self, min_count: int) -> DataFrame:
        """Return the pairs that occur in at least ``min_count`` baskets, with their exact ``count``."""
        return count_frequent_pairs(self.meetings(min_count), min_count)

    def frequent_pairs_with(self, item: Column, min_count: int) -> DataFrame:
        """Return the frequent pairs that include the literal ``item``, in one pass over the baskets containing it."""
        basket_ids = self.packed.filter(array_contains("items", item)).select("basket")
        items = lookup_join(self.packed, basket_ids, "basket", "left_semi").select(
            explode("items").alias("other")
        )
        pairs = items.select(
            least("other", item).alias("a"), greatest("other", item).alias("b")
        )
        return count_frequent_pairs(pairs.filter(col("a") < col("b")), min_count)


def count_frequent_pairs(cooccurrences: DataFrame, min_count: int) -> DataFrame:
    """Return the pairs with at least ``min_count`` co-occurrences, and their ``count``."""
    return cooccurrences.groupBy("a", "b").count().filter(col("count") >= min_count)


def explode_pairs(small_baskets: DataFrame) -> DataFrame:
    """Explode each row's sorted ``items`` into pairs ``a``, ``b``, keeping other columns. The arrays must be short."""
    later_items = F.slice("items", col("place") + 2, size("items"))
    exploded = small_baskets.filter(size("items") > 1).select(
        "*", posexplode("items").alias("place", "a")
    )
    return exploded.withColumn("b", explode(later_items)).drop(
        "items", "place", "large_size"
    )


def mirror_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return each pair in both directions, in columns named ``left_col`` and ``right_col``."""
    directions = [
        struct(col(left).alias(left_col), col(right).alias(right_col))
        for left, right in ("ab", "ba")
    ]
    return pairs.select(inline(array(*directions)), "*").drop("a", "b")


def large_basket_cooccurrences(
    basket_items: DataFrame, small_basket_pairs: DataFrame, min_count: int
) -> DataFrame:
    """Return the large-basket co-occurrences of pairs that can reach ``min_count``.

    ``basket_items`` holds the distinct ``basket``, ``item`` and ``large_size`` rows of the large baskets.
    ``small_basket_pairs`` holds the pairs that co-occur in a small basket.
    """
    largest_baskets = top_per_key(
        basket_items, ["item"], min_count - 1, [desc("large_size"), "basket"]
    )
    suffixes = materialize(
        largest_baskets.groupBy("item").agg(collect_list("basket").alias("withheld"))
    )
    prefixes = lookup_join(basket_items, suffixes, "item", "left").filter(
        col("withheld").isNull() | ~array_contains("withheld", col("basket"))
    )
    left, right = (prefixes.select("basket", col("item").alias(side)) for side in "ab")
    prefix_pairs = many_to_many_join(left, right, "basket").filter(col("a") < col("b"))

    candidates = small_basket_pairs.select("a", "b").unionByName(
        prefix_pairs.select("a", "b")
    )
    for side in "ab":
        candidates = lookup_join(
            candidates, suffixes.toDF(side, f"withheld_{side}"), side
        )
    probes = candidates.select(
        "a", "b", explode(array_union("withheld_a", "withheld_b")).alias("basket")
    )
    for side in "ab":
        probes = lookup_join(
            probes,
            basket_items.select("basket", col("item").alias(side)),
            ["basket", side],
            "left_semi",
        )
    return prefix_pairs.unionByName(probes.distinct())
