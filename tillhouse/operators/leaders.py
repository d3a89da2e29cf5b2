"""Top-k items per owner across several shared lists, without scanning long lists in full.

This is a two-pass version of the threshold algorithm (Fagin, Lotem and Naor, 2001). The first pass takes initial
candidates from the heads of an owner's lists. Their lowest exact score is the threshold (the ``bar`` column) that
any top-k item must reach. The second pass reads the lists until no unseen item can reach the threshold. The result
is exact, and a list shared by most owners costs each of them only a page or two.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    desc,
    every,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    max_by,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.arithmetic import coalesce_zero
from tillhouse.operators.joins import lookup_join, repartition_for_fanout
from tillhouse.operators.ranking import running_totals, sort_into_slices, top_per_key
from tillhouse.session import materialize

PAGE_ENTRIES = 8
# Lists with more entries than this use a distributed sort.
LONG_LIST = 10_000
CANDIDATE_KEYS = ["owner", "item"]


def top_items_per_owner(scored_df: DataFrame, limit: int) -> DataFrame:
    """Return each owner's top ``limit`` rows by ``value`` with their ``rank``, breaking ties by the smaller item."""
    return top_per_key(scored_df, ["owner"], limit, [desc("value"), "item"])


def as_runs(lists: DataFrame) -> DataFrame:
    """Normalise to runs: rows of ``list`` with ``items`` and ``values`` arrays. Scalars become one-element arrays."""
    if "items" in lists.columns:
        return lists.select("list", "items", "values")
    return lists.select(
        "list", array("item").alias("items"), array("value").alias("values")
    )


def _explode_entries(runs: DataFrame) -> DataFrame:
    return runs.select(
        "list", inline(arrays_zip("items", "values")).alias("item", "value")
    )


def _group_into_pages(ranked_df: DataFrame) -> DataFrame:
    entries = sort_array(collect_list(struct("place", "item", "value"))).alias(
        "entries"
    )
    pages = ranked_df.groupBy(
        "list", floor((col("place") - 1) / PAGE_ENTRIES).alias("page")
    ).agg(entries)
    return pages.select(
        "list",
        "page",
        col("entries.item").alias("items"),
        col("entries.value").alias("values"),
    )


def _build_sorted_pages(runs: DataFrame) -> DataFrame:
    """Sort each list by descending value and split it into 0-based pages of ``items`` and ``values``."""
    sizes = runs.groupBy("list").agg(F.sum(size("items")).alias("count"))
    order = [desc("value"), "item"]
    long_lists = materialize(sizes.filter(col("count") > LONG_LIST))
    rank = row_number().over(Window.partitionBy("list").orderBy(*order))
    short_entries = _explode_entries(
        repartition_for_fanout(
            lookup_join(runs, long_lists, "list", "left_anti"), "list"
        )
    )
    short_pages = _group_into_pages(short_entries.withColumn("place", rank))
    if long_lists.isEmpty():
        return short_pages
    sliced_df = sort_into_slices(
        _explode_entries(lookup_join(runs, long_lists, "list", "left_semi")),
        ["list", *order],
    )
    return short_pages.unionByName(
        materialize(_group_into_pages(running_totals(sliced_df, "list", place=lit(1))))
    )


def _summarise_lists(pages: DataFrame) -> DataFrame:
    """Return each list's number of ``pages`` and its possible ``stops``: the first entries of pages 1, 2, 4, 8..."""
    first_entry = struct(
        "page", col("items")[0].alias("item"), col("values")[0].alias("value")
    )
    stop = when(bit_count("page") == 1, first_entry)
    return pages.groupBy("list").agg(
        count("*").alias("pages"), collect_list(stop).alias("stops")
    )


def _read(
    owner_lists: DataFrame, pages: DataFrame, depth: Column, excluded: DataFrame
) -> DataFrame:
    """Return one row per owner and entry in the first ``depth`` pages of each list, or all pages if ``depth`` is null.

    Each ``excluded`` item adds a row with a null ``value``. Pages are repartitioned by owner before being exploded,
    so aggregating and ranking an owner's entries needs no further shuffle.
    """
    requests = owner_lists.withColumn(
        "page", explode(sequence(lit(0), least(depth, "pages") - 1))
    )
    exclusions = excluded.select("owner", array("item").alias("items"))
    owner_pages = repartition_for_fanout(
        lookup_join(requests, pages, ["list", "page"]).unionByName(
            exclusions, allowMissingColumns=True
        ),
        "owner",
    )
    entries = owner_pages.select("*", posexplode("items").alias("place", "item"))
    return entries.select(
        *owner_lists.columns, "item", get("values", "place").alias("value")
    )


def _sum_per_candidate(entries: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate ``entries`` per owner and item with ``agg_expr``, dropping excluded items."""
    is_allowed = every(col("value").isNotNull()).alias("is_allowed")
    return (
        entries.groupBy(*CANDIDATE_KEYS).agg(is_allowed, agg_expr).filter("is_allowed")
    )


def _score_threshold(value_col: str, item_col: str) -> Column:
    """Return the score the row's item needs to rank at or above ``item_col`` scoring ``value_col``, or 0 if null."""
    return coalesce_zero(col(value_col) + (col("item") > col(item_col)).cast("int"))


def _find_early_stops(owner_lists: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add each owner's ``stop``: a ``page``, and an upper bound on any item's total ``value`` from that page on.

    An item only reaches the bound by tying with that page's first entry in every list, so it sorts after all of them.
    """
    upper_bounds = (
        repartition_for_fanout(owner_lists, "owner")
        .select("owner", inline("stops"))
        .groupBy("owner", "page")
        .agg(F.sum("value").alias("value"), F.max("item").alias("item"))
    )
    safe_stop = when(
        col("value") < _score_threshold("bar.value", "bar.item"),
        struct("page", "value"),
    )
    return (
        thresholds.join(upper_bounds, "owner", "left")
        .groupBy("owner", "bar")
        .agg(F.min(safe_stop).alias("stop"))
    )


def _find_candidates(
    owner_lists: DataFrame, pages: DataFrame, excluded: DataFrame
) -> DataFrame:
    """Return the items that may reach the threshold, bounding their unseen values by each list's value at its stop."""
    depth = col("stop.page")
    stop_entry = get(F.filter("stops", lambda stop: stop.page == depth), 0)
    gap = coalesce_zero("bar.value") - coalesce_zero("stop.value")
    owner_lists = owner_lists.withColumns(
        {
            "at_stop": coalesce_zero(stop_entry.value),
            "gap": gap,
            "bar_item": col("bar.item"),
        }
    )
    entries = _read(owner_lists, pages, depth, excluded)
    surplus = col("value") - col("at_stop")
    min_surplus = _score_threshold("gap", "bar_item")
    relevant = entries.filter(surplus.isNull() | (surplus > 0) | (min_surplus <= 0))
    return _sum_per_candidate(
        relevant, (F.sum(surplus) >= F.max(min_surplus)).alias("may_lead")
    ).filter("may_lead")


def leading_items(
    lists: DataFrame,
    owner_lists: DataFrame,
    excluded: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    limit: int,
) -> DataFrame:
    """Return the ``top_items_per_owner`` across all items in each owner's lists, except the ``excluded`` ones.

    ``lists`` has rows of ``list``, ``item`` and a positive integer ``value``. ``owner_lists`` maps ``owner`` to
    ``list``, with the owner's number of excluded items in ``exclusions``. ``score_fn`` takes rows of ``owner`` and
    ``item`` and adds their exact ``value``, which must not exceed the sum of the item's values in the owner's lists.
    ``lists`` and ``excluded`` are read several times, which is cheaper with many entries per row (see ``as_runs``).
    """

    def add_scores(df: DataFrame) -> DataFrame:
        return score_fn(df.select(*CANDIDATE_KEYS))

    pages = materialize(_build_sorted_pages(as_runs(lists)))
    owner_lists = materialize(
        lookup_join(
            owner_lists.select("owner", "list", "exclusions"),
            _summarise_lists(pages),
            "list",
        )
    )
    heads = _read(
        owner_lists, pages, ceil((col("exclusions") + limit) / PAGE_ENTRIES), excluded
    )
    initial_top_k = materialize(
        add_scores(
            top_items_per_owner(
                _sum_per_candidate(heads, F.sum("value").alias("value")), limit
            )
        )
    )
    lowest_ranked = max_by(struct("value", "item"), struct(-col("value"), "item"))
    thresholds = initial_top_k.groupBy("owner").agg(
        when(count("*") == limit, lowest_ranked).alias("bar")
    )
    stops = materialize(_find_early_stops(owner_lists, thresholds))
    items_to_skip = excluded.select(*CANDIDATE_KEYS).unionByName(
        initial_top_k.select(*CANDIDATE_KEYS)
    )
    candidates = _find_candidates(
        lookup_join(owner_lists, stops, "owner"), pages, items_to_skip
    )
    return top_items_per_owner(initial_top_k.unionByName(add_scores(candidates)), limit)
