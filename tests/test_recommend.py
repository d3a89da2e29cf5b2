from __future__ import annotations

import random
from collections import Counter, defaultdict
from unittest import mock

import pytest
from pyspark.sql.functions import array, col, explode, floor, format_string, lit

from tests.support import (
    assert_matches_definition,
    crash_when_publishing,
    items_of,
    collect_sorted_rows,
    write_shop,
)
from tests.traffic import measure_shuffles_per_id
from tillhouse import Shop, Store
from tillhouse.operators.frames import create_local_df
from tillhouse.recommend import peer_tallies, peers
from tillhouse.recommend.bundles import frequent_product_sets
from tillhouse.recommend.categories import cross_sell_matrix, pivot_matrix
from tillhouse.recommend.products import (
    RULES,
    product_recommendations,
    recommendation_publish,
    suggestions_for,
)
from tillhouse.recommend.rules import order_baskets, product_pair_rules


def write_basket_shop(shop_dir, baskets: dict[str, str]) -> str:
    """Write a shop dataset with one order per basket, using the basket key as both order ID and customer ID.

    Each letter in a basket is one unit of a product stocked above its safety level.
    """
    products = sorted({product for basket in baskets.values() for product in basket})
    return write_shop(
        shop_dir,
        products=[{"product_id": product} for product in products],
        inventory=[
            {"product_id": product, "stock_qty": 9, "safety_stock": 1}
            for product in products
        ],
        customers=[
            {"customer_id": basket_id, "customer_unique_id": basket_id}
            for basket_id in baskets
        ],
        shop_orders=[
            {"order_id": basket_id, "customer_id": basket_id} for basket_id in baskets
        ],
        order_reviews=[
            {"review_id": basket_id, "order_id": basket_id, "review_score": 4}
            for basket_id in baskets
        ],
        order_items=items_of(baskets),
    )


@pytest.fixture(scope="module")
def one_rule(tmp_path_factory) -> str:
    """Write a shop dataset with 20 orders: 8 contain A, 9 contain B and 6 contain both."""
    baskets = ["AAB"] * 6 + ["A"] * 2 + ["B"] * 3 + ["CD"] * 4 + ["E"] * 5
    return write_basket_shop(
        tmp_path_factory.mktemp("rule"),
        {f"o{i}": basket for i, basket in enumerate(baskets)},
    )


def test_confidence_support_and_lift(spark, one_rule):
    assert collect_sorted_rows(product_pair_rules(spark, one_rule)) == [
        ("A", "B", 6, 75.0, 30.0, 1.6667)
    ]
    assert collect_sorted_rows(
        product_pair_rules(spark, one_rule, min_orders=4), "product_a", "lift"
    ) == [
        ("A", 1.6667),
        ("C", 5.0),
    ]


def test_lift_uses_rounded_consequent_support(spark, one_rule):
    # B's support is 0.45, which rounds to 0.5 at one decimal place and to 0 at zero places.
    assert collect_sorted_rows(
        product_pair_rules(spark, one_rule, share_places=1), "lift"
    ) == [(1.5,)]
    assert collect_sorted_rows(
        product_pair_rules(spark, one_rule, share_places=0), "lift"
    ) == [(None,)]


def test_recommendations_are_bidirectional_only_when_requested(spark, one_rule):
    assert product_recommendations(spark, one_rule, "B").isEmpty()
    reverse_df = product_recommendations(spark, one_rule, "B", limit=1, both_ways=True)
    assert collect_sorted_rows(
        reverse_df, "product_id", "rank", "recommended_product_id", "confidence_pct"
    ) == [("B", 1, "A", 66.67)]


def test_serving_table_is_published_atomically(spark, one_rule, output_dir):
    recommendation_publish(spark, one_rule, output_dir)
    with crash_when_publishing(1):
        recommendation_publish(spark, one_rule, output_dir, min_orders=4)
    assert collect_sorted_rows(suggestions_for(spark, output_dir, "B")) == [
        ("B", 1, "A", 6, 66.67, 1.6667)
    ]
    assert suggestions_for(spark, output_dir, "C").isEmpty()
    assert Store(spark, output_dir).read(RULES).count() == 1


def test_frequent_itemsets_are_generated_up_to_max_size(spark, tmp_path):
    shop_dir = write_basket_shop(
        tmp_path, {**{f"o{n}": "ABCDE" for n in range(5)}, "more": "ABC"}
    )
    itemsets = collect_sorted_rows(
        frequent_product_sets(spark, shop_dir), "product_set", "set_size", "order_count"
    )
    assert Counter(size for _, size, _ in itemsets) == {2: 10, 3: 10, 4: 5}
    assert {itemset for itemset, _, count in itemsets if count == 6} == {
        "A,B",
        "A,C",
        "B,C",
        "A,B,C",
    }


def test_wide_matrix_matches_long_format(spark, odd_shop, output_dir):
    cells = collect_sorted_rows(cross_sell_matrix(spark, odd_shop, output_dir, size=4))
    wide_df = Store(spark, output_dir).read("cross_sell_wide")
    assert len(cells) == 16
    assert (
        sorted(
            (row[0], column, row[column])
            for row in wide_df.collect()
            for column in wide_df.columns[1:]
        )
        == cells
    )


def test_pivot_disambiguates_categories_differing_only_in_case(spark):
    cells_df = create_local_df(
        spark,
        [("a.b", "A.b", 1), ("a.b", "a.b", 0)],
        "category_a string, category_b string, co_purchase_count long",
    )
    assert [row.asDict() for row in pivot_matrix(cells_df).collect()] == [
        {"category_a": "a.b", "A.b": 1, "a.b_": 0}
    ]


def test_peer_with_multiple_shared_products_is_counted_once(spark, tmp_path):
    shop_dir = write_basket_shop(
        tmp_path, {"u1": "XW", "u2": "XWY", "u3": "XYY", "u4": "YZ"}
    )
    assert collect_sorted_rows(
        peers.customer_recommendations_lookup(spark, shop_dir, "u1")
    ) == [("u1", 1, "Y", None, 2, 1.5)]
    assert peers.customer_recommendations_lookup(spark, shop_dir, "stranger").isEmpty()


@pytest.mark.parametrize("job", [product_pair_rules, frequent_product_sets])
def test_large_basket_strategy_matches_sql_definition(
    spark, odd_shop, small_baskets, job
):
    shop = Shop.open(spark, odd_shop)
    assert shop.shared(order_baskets).has_large
    assert_matches_definition(job(spark, shop), odd_shop, job.__name__)


@pytest.mark.parametrize(
    ("shopper", "head_rows", "min_head", "crowd"),
    [(9, 2048, 3, 1000), (9, 1, 1, 2), (1000, 64, 2, 2)],
)
def test_heavy_buyer_strategy_matches_sql_definition(
    spark, odd_shop, monkeypatch, shopper, head_rows, min_head, crowd
):
    monkeypatch.setattr(peer_tallies, "SHOPPER_PRODUCTS", shopper)
    monkeypatch.setattr(peer_tallies, "HEAD_ROWS", head_rows)
    monkeypatch.setattr(peer_tallies, "MIN_HEAD", min_head)
    monkeypatch.setattr(peer_tallies, "CROWD", crowd)
    recommendations_df = peers.customer_recommendations_all(spark, odd_shop)
    assert_matches_definition(
        recommendations_df, odd_shop, "customer_recommendations_all"
    )


def test_shared_best_sellers_do_not_cause_pairwise_buyer_join(spark):
    customers_df = spark.range(30_000).select(
        col("id"), col("id").cast("string").alias("name")
    )
    long_tail_product = format_string("p%05d", floor(col("id") / 3))
    basket = array(lit("hit"), lit("second hit"), lit("third hit"), long_tail_product)
    shop = Shop(
        spark,
        tables={
            "customers": customers_df.select(
                col("name").alias("customer_id"),
                col("name").alias("customer_unique_id"),
            ),
            "shop_orders": customers_df.select(
                col("name").alias("order_id"), col("name").alias("customer_id")
            ),
            "order_items": customers_df.select(
                col("name").alias("order_id"), explode(basket).alias("product_id")
            ),
            "products": customers_df.select(
                long_tail_product.alias("product_id")
            ).distinct(),
        },
    )
    recommendations_by_customer = defaultdict(list)
    for customer, _, product, count, _ in collect_sorted_rows(
        peers.customer_recommendations_all(spark, shop, limit=2)
    ):
        recommendations_by_customer[customer].append((product, count))
    assert len(recommendations_by_customer) == 30_000
    assert recommendations_by_customer["0"] == [("p00001", 3), ("p00002", 3)]
    assert recommendations_by_customer["29999"] == [("p00000", 3), ("p00001", 3)]


def test_scoring_input_scales_linearly_with_buyers_for_equally_popular_products(spark):
    def count_scoring_input_rows(num_buyers: int) -> int:
        rng = random.Random(num_buyers)
        purchase_rows = [
            (str(customer), f"p{product}", 1)
            for customer in range(num_buyers)
            for product in rng.sample(range(30), 4)
        ]
        purchases_df = create_local_df(
            spark,
            purchase_rows,
            "customer_unique_id string, product_id string, units long",
        )
        with mock.patch.object(
            peer_tallies, "leading_items", side_effect=InterruptedError
        ) as mock_search:
            with pytest.raises(InterruptedError):
                peer_tallies.top_peer_candidates(
                    purchases_df, purchases_df.select("product_id").distinct(), 5
                )
        terms_df, entries_df = mock_search.call_args.args[3].args
        assert terms_df.filter(col("list")[0] < 0).isEmpty()
        return terms_df.count() + entries_df.count()

    assert count_scoring_input_rows(8000) < 4.2 * count_scoring_input_rows(2000)


def test_single_product_recommendations_match_full_table(
    spark, odd_shop, small_baskets
):
    shop = Shop.open(spark, odd_shop)
    all_rows = collect_sorted_rows(product_recommendations(spark, shop, both_ways=True))
    for product in (
        all_rows[0][0],
        all_rows[len(all_rows) // 2][0],
        all_rows[-1][0],
        "unsold",
    ):
        single_product_df = product_recommendations(
            spark, shop, product, both_ways=True
        )
        assert collect_sorted_rows(single_product_df) == [
            row for row in all_rows if row[0] == product
        ]


def test_peer_counting_limits_shuffles_of_customer_ids(spark, tmp_path):
    assert (
        1
        < measure_shuffles_per_id(
            spark, tmp_path, peers.customer_recommendations_all, "customer_unique_id"
        )
        < 4
    )


def test_sharded_list_strategy_matches_sql_definition(spark, odd_shop, monkeypatch):
    monkeypatch.setattr(peer_tallies, "SHARD_ENTRIES", 4)
    monkeypatch.setattr(peer_tallies, "TERM_ENTRIES", 1)
    monkeypatch.setattr("tillhouse.operators.leaders.LONG_LIST", 20)
    recommendations_df = peers.customer_recommendations_all(spark, odd_shop)
    assert_matches_definition(
        recommendations_df, odd_shop, "customer_recommendations_all"
    )


def test_product_pairs_are_stored_once_and_searched_via_shards(spark):
    purchase_rows = [
        (customer, product, 1)
        for customer, basket in {"u1": "ABCD", "u2": "ABE"}.items()
        for product in basket
    ]
    purchases_df = create_local_df(
        spark, purchase_rows, "customer_unique_id string, product_id string, units long"
    )
    with (
        mock.patch.object(
            peer_tallies, "_holdings", wraps=peer_tallies._holdings
        ) as mock_holdings,
        mock.patch.object(
            peer_tallies, "leading_items", side_effect=InterruptedError
        ) as mock_search,
        pytest.raises(InterruptedError),
    ):
        peer_tallies.top_peer_candidates(
            purchases_df, purchases_df.select("product_id").distinct(), 5
        )
    pairs_df, partners_df = mock_holdings.call_args.args
    search_input_df, (_, shards_df) = (
        mock_search.call_args.args[0],
        mock_search.call_args.args[3].args,
    )
    assert (pairs_df.count(), partners_df.count(), search_input_df.count()) == (
        6 + 3,
        8,
        len("ABCDE"),
    )
    assert set(search_input_df.inputFiles()) == set(shards_df.inputFiles())


def test_pairs_preserve_per_product_units_with_null_unknown_and_duplicate_ids(spark):
    baskets = {
        "u1": "AABBBX",
        "u2": ["A", None],
        "u3": "B",
        "u4": "X",
        "u5": [None],
        "nameless": "ABC",
        None: "AC",
    }
    items = [
        (order, product) for order, basket in baskets.items() for product in basket
    ]
    customers = [
        (customer_id, None if customer_id == "nameless" else customer_id)
        for customer_id in baskets
    ]
    tables = {
        "customers": create_local_df(
            spark, customers, "customer_id string, customer_unique_id string"
        ),
        "shop_orders": create_local_df(
            spark, zip(baskets, baskets), "order_id string, customer_id string"
        ),
        "order_items": create_local_df(
            spark, items, "order_id string, product_id string"
        ),
        "products": create_local_df(
            spark, [("A",), ("B",), ("C",), (None,)], "product_id string"
        ),
    }
    assert collect_sorted_rows(
        peers.customer_recommendations_all(spark, Shop(spark, tables=tables))
    ) == [
        ("u2", 1, "B", 1, 3.0),
        ("u3", 1, "A", 1, 2.0),
        ("u4", 1, "A", 1, 2.0),
        ("u4", 2, "B", 1, 3.0),
    ]
