from __future__ import annotations

import itertools
import random
import statistics
from collections import Counter
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    format_string,
    least,
    lit,
    ntile,
    row_number,
    spark_partition_id,
    when,
)

from tests.brute_force import balances_before
from tests.support import assert_same_rows, sort_rows, collect_sorted_rows, settings
from tillhouse.functions.arithmetic import rounded_ratio
from tillhouse.operators import balances
from tillhouse.operators.balances import add_balances
from tillhouse.operators.baskets import SMALL_BASKET, Baskets
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import create_local_df
from tillhouse.operators.joins import lookup_join, many_to_many_join, filter_new_rows
from tillhouse.operators.leaders import leading_items
from tillhouse.operators.quantiles import add_ntiles, exact_median
from tillhouse.operators.ranking import (
    SLICE,
    number_rows,
    running_totals,
    sort_into_slices,
)

CHANGES = {
    "sells out often": [-1] * 12 + [3, 5, -4, -9, 0],
    "plenty": [-1, -1, -3, 9],
    "hovers": [-1, -1, -1, 4, -7, 6],
    "never forgets its start": [-10, -20, 10, 10],
    "huge amounts": [-(2**31), 2**31 - 1, -1, 2**30],
}


@pytest.mark.parametrize("amounts", CHANGES.values(), ids=CHANGES)
def test_balances_for_key_spanning_many_partitions(spark, many_slices, amounts):
    rng = random.Random(7)
    opening_balances = {
        "a": 3,
        "busy": 17,
        "busy too": -4,
        "quiet": 0,
        "z": 10**12,
        None: None,
    }
    row_counts = {
        "a": 20,
        "busy": 2500,
        "busy too": 900,
        "quiet": 1,
        "z": 300,
        None: 400,
    }
    changes = {
        key: [rng.choice(amounts) if key else 0 for _ in range(count)]
        for key, count in row_counts.items()
    }
    rows = [
        (key, step, opening_balances[key], change)
        for key in changes
        for step, change in enumerate(changes[key])
    ]
    rng.shuffle(rows)
    partitioned_df = sort_into_slices(
        create_local_df(spark, rows, "key string, step int, opening long, change long"),
        ["key", "step"],
    )
    assert (
        partitioned_df.filter(col("key") == "busy").select(SLICE).distinct().count() > 5
    )

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        actual = collect_sorted_rows(
            add_balances(partitioned_df, "key", "opening", "change", "before"),
            "key",
            "step",
            "before",
        )
    assert actual == sort_rows(
        (key, step, balance)
        for key in changes
        for step, balance in enumerate(
            balances_before(opening_balances[key] or 0, changes[key])
        )
    )


@pytest.mark.parametrize("opening", [0, 40, 10**6])
@pytest.mark.parametrize(
    "amounts", [[-1, -1, 3], [-1, -1, -1, 2], [-1, -6, 9]], ids=str
)
def test_rejected_adjustment_in_every_partition_needs_at_most_one_rescan(
    spark, many_slices, opening, amounts
):
    rng = random.Random(3)
    changes = [
        -(10**8) if step % 150 == 75 else rng.choice(amounts) for step in range(4800)
    ]
    rows = [("a", step, opening, change) for step, change in enumerate(changes)]
    partitioned_df = sort_into_slices(
        create_local_df(spark, rows, "key string, step int, opening long, change long"),
        ["key", "step"],
    )
    with mock.patch.object(
        balances, "_describe_again", wraps=balances._describe_again
    ) as rescan_spy:
        actual = collect_sorted_rows(
            add_balances(partitioned_df, "key", "opening", "change", "before"),
            "step",
            "before",
        )
    assert (
        actual == list(enumerate(balances_before(opening, changes)))
        and rescan_spy.call_count <= 1
    )


def test_partition_is_rescanned_when_opening_balance_is_out_of_range(
    spark, many_slices, monkeypatch
):
    monkeypatch.setattr(balances, "RANGES", 0)
    changes = random.Random(5).choices([-10, -20, -3, 10, 11], k=300)
    rows = [("a", step, 7, change) for step, change in enumerate(changes)]
    partitioned_df = sort_into_slices(
        create_local_df(spark, rows, "key string, step int, opening long, change long"),
        ["key", "step"],
    )
    with mock.patch.object(
        balances, "_describe_again", wraps=balances._describe_again
    ) as rescan_spy:
        actual = collect_sorted_rows(
            add_balances(partitioned_df, "key", "opening", "change", "before"),
            "step",
            "before",
        )
    assert actual == list(enumerate(balances_before(7, changes))) and rescan_spy.called


def test_pair_generation_prunes_infrequent_items(spark):
    basket_items = [
        (basket, item)
        for basket in range(6)
        for item in ("a", "b", f"rare {basket % 2}")
    ]
    pairs_df = Baskets.gather(
        create_local_df(spark, basket_items, "basket int, item string")
    ).meetings(5)
    assert collect_sorted_rows(pairs_df, "a", "b") == [("a", "b")] * 6


def test_running_totals_and_row_numbers_continue_across_partitions(spark, many_slices):
    df = spark.range(3000).select(
        "id", when(col("id") % 3 > 0, 7).otherwise(col("id") % 50).alias("key")
    )
    expected_total = F.sum("id").over(Window.partitionBy("key").orderBy("id"))
    totals_df = running_totals(
        sort_into_slices(df, ["key", "id"]), "key", total=col("id")
    )
    assert collect_sorted_rows(totals_df, "id", "total") == collect_sorted_rows(
        df.select("id", expected_total)
    )
    order_by = [desc("key"), "id"]
    assert collect_sorted_rows(
        number_rows(df, order_by, "n"), "id", "n"
    ) == collect_sorted_rows(
        df.select("id", row_number().over(Window.orderBy(*order_by)))
    )


@pytest.mark.parametrize("count", [1, 3, 5, 7, 503])
def test_add_ntiles_matches_spark_ntile(spark, many_slices, count):
    df = spark.range(count).select(
        format_string("p%03d", "id").alias("name"), (col("id") * 7 % 4).alias("value")
    )
    ntiles_df = add_ntiles(df, {"up": col("value"), "down": -col("value")}, "name", 5)
    expected = [
        ntile(5).over(Window.orderBy(order_by, "name"))
        for order_by in (asc("value"), desc("value"))
    ]
    assert collect_sorted_rows(ntiles_df, "name", "up", "down") == collect_sorted_rows(
        df.select("name", *expected)
    )


def test_exact_median(spark):
    rng = random.Random(3)
    groups = {
        size: [rng.choice([0.0, 0.25, -3.5, rng.uniform(-9, 9)]) for _ in range(size)]
        for size in (1, 2, 3, 10, 401)
    }
    rows = [(size, value) for size, group in groups.items() for value in [*group, None]]
    medians_df = exact_median(
        create_local_df(spark, rows, "key int, value double"),
        ["key"],
        "value",
        1,
        "median",
    )
    assert_same_rows(
        collect_sorted_rows(medians_df),
        [(size, statistics.median(group)) for size, group in groups.items()],
    )


def test_ratios_round_half_away_from_zero_without_double_rounding(spark):
    cases = [
        (1005, 1000, "1.01"),
        (-1005, 1000, "-1.01"),
        (10**13 // 200 - 1, 10**13, "0.00"),
        (2, 3, "0.67"),
        (1, 0, None),
    ]
    ratios_df = create_local_df(
        spark, [case[:2] for case in cases], "a long, b long"
    ).select("a", "b", rounded_ratio("a", "b", 2))
    assert collect_sorted_rows(ratios_df) == sort_rows(
        (a, b, ratio and Decimal(ratio)) for a, b, ratio in cases
    )


@pytest.mark.parametrize("min_count", [1, 2, 5])
def test_frequent_pairs_with_large_baskets(spark, small_baskets, min_count):
    rng = random.Random(min_count)
    sizes = [1, 2, 3, 6] * 40 + [64, 65, 70, 70, 90, 100, 110, 140]
    raw_baskets = [
        rng.sample(range(max(size, rng.choice([12, 140]))), size) for size in sizes
    ] + [[1, 2] * 200]
    basket_items_df = create_local_df(
        spark,
        [(n, item) for n, basket in enumerate(raw_baskets) for item in basket],
        "basket int, item int",
    )
    baskets = Baskets.gather(basket_items_df)
    pair_counts = Counter(
        pair
        for basket in raw_baskets
        for pair in itertools.combinations(sorted(set(basket)), 2)
    )
    assert baskets.count == len(raw_baskets)
    assert collect_sorted_rows(baskets.frequent_pairs(min_count)) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= min_count
    )


def test_full_catalogue_basket_does_not_cause_pair_explosion(spark):
    full_basket_df = spark.range(100_000).select(
        lit(-1).alias("basket"), col("id").alias("item")
    )
    small_baskets_df = spark.range(8).select(
        (col("id") / 2).cast("int").alias("basket"), (col("id") % 2).alias("item")
    )
    baskets = Baskets.gather(full_basket_df.unionByName(small_baskets_df))
    assert baskets.packed.agg(F.max(F.size("items"))).first()[0] < 2 * SMALL_BASKET
    assert collect_sorted_rows(baskets.meetings(5), "basket") == [
        (-1,),
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = list(range(200))
    random.Random(5).shuffle(path_nodes)
    edges = [
        *itertools.pairwise(path_nodes),
        *[(999, leaf) for leaf in range(500, 700)],
        (800, 801),
        (801, 800),
        (900, 900),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "x int, y int"), "x", "y"
    )
    expected = {
        **dict.fromkeys(path_nodes, 0),
        **dict.fromkeys([*range(500, 700), 999], 500),
        800: 800,
        801: 800,
    }
    assert collect_sorted_rows(components_df) == sorted(expected.items())


def compute_top_items(
    spark, score_lists: dict, lists_by_owner: dict, exclusions: dict, limit: int
) -> tuple[list[tuple], int]:
    """Return the top items per owner and the number of candidates scored.

    An item's score is the sum of its values in the owner's lists, minus one if its ID is divisible by three.
    """
    rows = [
        (list_id, item, value)
        for list_id, item_scores in score_lists.items()
        for item, value in item_scores.items()
    ]
    entries_df = create_local_df(spark, rows, "list int, item int, value long")
    rows = [
        (owner, list_id, len(exclusions[owner]))
        for owner, list_ids in lists_by_owner.items()
        for list_id in list_ids
    ]
    owner_lists_df = create_local_df(spark, rows, "owner int, list int, exclusions int")
    exclusions_df = create_local_df(
        spark,
        [(owner, item) for owner in lists_by_owner for item in exclusions[owner]],
        "owner int, item int",
    )
    candidate_counts = []

    def score_candidates(candidates_df):
        candidate_counts.append(candidates_df.count())
        grouped = (
            candidates_df.join(owner_lists_df, "owner")
            .join(entries_df, ["list", "item"])
            .groupBy("owner", "item")
        )
        return grouped.agg(
            (F.sum("value") - (col("item") % 3 == 0).cast("int")).alias("value")
        )

    return collect_sorted_rows(
        leading_items(
            entries_df, owner_lists_df, exclusions_df, score_candidates, limit
        ),
        "owner",
        "rank",
        "item",
        "value",
    ), sum(candidate_counts)


@pytest.mark.parametrize("limit", [1, 5, 30])
def test_top_items_match_brute_force(spark, many_slices, limit):
    rng = random.Random(limit)
    list_specs = itertools.product(
        [1, 3, 8, 9, 16, 17, 70, 200],
        [[1], [1, 1, 1, 2], [1, 1, 2, 2, 3, 4, 9], range(1, 90)],
    )
    score_lists = {
        list_id: {item: rng.choice(values) for item in rng.sample(range(220), length)}
        for list_id, (length, values) in enumerate(list_specs)
    }
    lists_by_owner = {
        owner: rng.sample(sorted(score_lists), rng.choice([1, 2, 2, 3, 7]))
        for owner in range(400)
    }
    exclusions = {
        owner: rng.sample(range(220), rng.choice([0, 4, 60, 220]))
        for owner in lists_by_owner
    }
    expected = []
    for owner, list_ids in lists_by_owner.items():
        totals = sum((Counter(score_lists[list_id]) for list_id in list_ids), Counter())
        ranked = sorted(
            ((item % 3 == 0) - total, item)
            for item, total in totals.items()
            if item not in exclusions[owner]
        )
        expected += [
            (owner, rank, item, -value)
            for rank, (value, item) in enumerate(ranked[:limit], 1)
        ]
    assert (
        compute_top_items(spark, score_lists, lists_by_owner, exclusions, limit)[0]
        == expected
    )


def test_top_items_search_stops_early_on_long_list_of_ties(spark):
    score_lists = {0: dict.fromkeys(range(1, 30_000, 3), 2), 1: {29_998: 1}}
    top_items, candidate_count = compute_top_items(
        spark, score_lists, {7: [0, 1]}, {7: [1]}, limit=2
    )
    assert top_items == [(7, 1, 29_998, 3), (7, 2, 4, 2)]
    assert candidate_count < 10


def test_many_to_many_join_matches_inner_join_and_distributes_hot_key(spark):
    left_df = spark.range(300).select(
        col("id").alias("x"), least(col("id"), lit(20)).alias("key")
    )
    right_df = spark.range(10, 200).select(
        col("id").alias("y"), least(col("id"), lit(20)).alias("key")
    )
    joined_df = many_to_many_join(left_df, right_df, "key", tile=16)
    assert collect_sorted_rows(joined_df, "x", "y") == collect_sorted_rows(
        left_df.join(right_df, "key"), "x", "y"
    )
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_filter_new_rows_broadcasts_small_batch_to_avoid_shuffling_history(spark):
    batch_df = create_local_df(
        spark, [(-1, "a"), (-1, "a"), (7, "b"), (None, "c")], "id long, note string"
    )
    new_rows_df = filter_new_rows(batch_df, spark.range(3_000_000), "id")
    assert sort_rows(new_rows_df.collect()) == [(None, "c"), (-1, "a"), (-1, "a")]
    plan = new_rows_df._jdf.queryExecution().executedPlan().toString()
    semi_joins = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert semi_joins and all("BroadcastHashJoin" in line for line in semi_joins)


def test_lookup_join_allows_aqe_skew_handling_between_aggregations(spark):
    fact_df = spark.range(0, 300_000, 1, 16).select(
        "id", when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    )
    dimension_df = (
        spark.range(600_000).groupBy((col("id") % 300_000).alias("key")).count()
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        totals_df = (
            lookup_join(fact_df, dimension_df, "key")
            .groupBy("key")
            .agg(F.sum("id").alias("ids"), F.sum("count").alias("n"))
        )
        grand_total_df = totals_df.agg(F.max("ids"), F.sum("n"))
        assert grand_total_df.collect()[0][1] == 600_000
        assert (
            "skew=true"
            in grand_total_df._jdf.queryExecution().executedPlan().toString()
        )
