"""Test model accuracy on holdout data and check for data leakage past the training cutoff."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tests.support import (
    assert_same_rows,
    sort_rows,
    items_of,
    read_tables,
    collect_sorted_rows,
    write_shop,
)
from tests.traffic import measure_shuffles_per_id
from tillhouse import Shop, Store
from tillhouse.functions.dates import days, moment
from tillhouse.models.demand import demand_forecast_week
from tillhouse.models.review_risk import negative_review_model
from tillhouse.models.routes import delivery_route_plan
from tillhouse.models.segments import PROFILES, rfm_clusters
from tillhouse.models.shipping import delivery_days_model, freight_model
from tillhouse.models.tastes import (
    HASH_FUNCTIONS,
    TASTES,
    learned_customer_recommendations,
)
from tillhouse.models.training import CUTOFF, METRICS, MODEL_PATH
from tillhouse.schema import DELIVERED, PURCHASED

CUTOFF_TIME = datetime.fromisoformat(CUTOFF)
BOTH_SHOPS = pytest.mark.parametrize("shop_name", ["sample_shop", "odd_shop"])


def metrics(spark, output_dir: str) -> dict:
    return dict(Store(spark, output_dir).read(METRICS).collect())


def check_regression(
    spark, output_dir: str, predictions: list[tuple], labels: dict[tuple, tuple]
) -> float:
    """Validate predictions and return their MAE relative to a baseline that predicts the training median.

    ``labels`` maps each key to its purchase time and actual value.
    """
    assert [row[:-1] for row in predictions] == sorted(
        (*key, value) for key, (time, value) in labels.items() if time >= CUTOFF_TIME
    )
    assert all(0 <= row[-1] < math.inf for row in predictions)
    median = np.median(
        [float(value) for time, value in labels.values() if time < CUTOFF_TIME]
    )
    mae = np.mean([abs(float(row[-2]) - row[-1]) for row in predictions])
    assert metrics(spark, output_dir)["mean_absolute_error"] == pytest.approx(mae)
    assert (
        LinearRegressionModel.load(
            Store(spark, output_dir).marks[MODEL_PATH]
        ).numFeatures
        > 0
    )
    return mae / np.mean([abs(float(row[-2]) - median) for row in predictions])


def flag_orders_after_cutoff(shop: Shop):
    return shop["shop_orders"].select(
        "order_id", (F.col(PURCHASED) >= moment(CUTOFF)).alias("later")
    )


@BOTH_SHOPS
def test_delivery_days(spark, request, shop_name, output_dir):
    shop_dir = request.getfixturevalue(shop_name)
    labels = {
        (row["order_id"],): (
            row[PURCHASED],
            (row[DELIVERED].date() - row[PURCHASED].date()).days,
        )
        for row in read_tables(shop_dir)["shop_orders"]
        if row["order_status"] == "delivered"
        and row[DELIVERED]
        and row[DELIVERED] >= row[PURCHASED]
    }
    relative_mae = check_regression(
        spark,
        output_dir,
        collect_sorted_rows(delivery_days_model(spark, shop_dir, output_dir)),
        labels,
    )
    assert relative_mae < 0.7 or shop_name == "odd_shop"


@BOTH_SHOPS
def test_freight(spark, request, shop_name, output_dir):
    shop_dir = request.getfixturevalue(shop_name)
    tables = read_tables(shop_dir)
    purchase_times = {row["order_id"]: row[PURCHASED] for row in tables["shop_orders"]}
    labels = {
        (row["order_id"], row["order_item_id"]): (
            purchase_times[row["order_id"]],
            row["freight_value"],
        )
        for row in tables["order_items"]
        if row["order_id"] in purchase_times
        and all(
            row[name] is not None and row[name] >= 0
            for name in ("price", "freight_value")
        )
    }
    relative_mae = check_regression(
        spark,
        output_dir,
        collect_sorted_rows(freight_model(spark, shop_dir, output_dir)),
        labels,
    )
    assert relative_mae < 0.45 or shop_name == "odd_shop"


@BOTH_SHOPS
def test_review_risk(spark, request, shop_name, output_dir):
    shop_dir = request.getfixturevalue(shop_name)
    tables = read_tables(shop_dir)
    scores = defaultdict(list)
    for row in tables["order_reviews"]:
        if row["review_score"] in range(1, 6):
            scores[row["order_id"]].append(row["review_score"])
    predictions = collect_sorted_rows(
        negative_review_model(spark, shop_dir, output_dir)
    )
    holdout_ids = [
        row["order_id"]
        for row in tables["shop_orders"]
        if row[PURCHASED] >= CUTOFF_TIME and row["order_id"] in scores
    ]
    assert [row[:2] for row in predictions] == sorted(
        (order_id, min(scores[order_id]) <= 2) for order_id in holdout_ids
    )
    assert all(0 <= risk <= 1 for *_, risk in predictions)
    negative_review_risks, other_risks = (
        np.array([risk for _, is_negative, risk in predictions if is_negative == label])
        for label in (True, False)
    )
    auc = np.mean(np.sign(negative_review_risks[:, None] - other_risks) / 2 + 0.5)
    assert metrics(spark, output_dir)["area_under_roc"] == pytest.approx(auc)
    assert auc > 0.75 or shop_name == "odd_shop"


@pytest.mark.parametrize(
    ("job", "table", "column", "changed"),
    [
        (
            delivery_days_model,
            "shop_orders",
            DELIVERED,
            lambda col: when(col >= F.col(PURCHASED), col + days(9)),
        ),
        (
            freight_model,
            "order_items",
            "freight_value",
            lambda col: (col * 3).cast("decimal(10,2)"),
        ),
        (negative_review_model, "order_reviews", "review_score", lambda col: 6 - col),
    ],
    ids=["delivery", "freight", "reviews"],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, odd_shop, job, table, column, changed
):
    shop = Shop.open(spark, odd_shop)
    flagged_df = shop[table].join(flag_orders_after_cutoff(shop), "order_id", "left")
    perturbed_df = flagged_df.withColumn(
        column, when(F.col("later"), changed(F.col(column))).otherwise(F.col(column))
    ).drop("later")
    before, after = (
        collect_sorted_rows(job(spark, source))
        for source in (shop, shop.with_tables(**{table: perturbed_df}))
    )
    assert before != after
    assert_same_rows(
        *(
            [(*row[:-2], round(row[-1], 3)) for row in result]
            for result in (before, after)
        )
    )


@pytest.mark.parametrize("shop_name", ["large_sample_shop", "odd_shop"])
def test_demand_forecast(spark, request, shop_name, output_dir):
    shop_dir = request.getfixturevalue(shop_name)
    forecast_start = datetime(2024, 12, 25)
    tables = read_tables(shop_dir)
    week_offsets = {
        row["order_id"]: (row[PURCHASED] - forecast_start) // timedelta(weeks=1)
        for row in tables["shop_orders"]
    }
    units_sold = Counter(
        (row["product_id"], week_offsets[row["order_id"]])
        for row in tables["order_items"]
        if row["order_id"] in week_offsets
    )
    inventory = {row["product_id"]: row for row in tables["inventory"]}
    forecast = collect_sorted_rows(demand_forecast_week(spark, shop_dir, output_dir))

    expected_products = sorted(
        {product for product, week in units_sold if week < 0 and product in inventory}
    )
    assert [(row[0], row[2], row[3]) for row in forecast] == [
        (product, units_sold[product, 0], units_sold[product, -1])
        for product in expected_products
    ]
    for product, units, _, _, restock in forecast:
        available_units = (
            inventory[product]["stock_qty"]
            - inventory[product]["safety_stock"]
            + restock
        )
        assert (
            units >= 0
            and available_units > units
            and (restock == 0 or available_units - 1 <= units)
        )
    model_metrics = metrics(spark, output_dir)
    assert model_metrics["absolute_error"] == pytest.approx(
        sum(abs(row[1] - row[2]) for row in forecast)
    )
    if shop_name == "large_sample_shop":
        assert model_metrics["absolute_error"] < model_metrics["previous_week_error"]
        assert model_metrics["forecast_units"] == pytest.approx(
            model_metrics["actual_units"], rel=0.2
        )

    shop = Shop.open(spark, shop_dir)
    training_shop = shop.with_tables(
        shop_orders=shop["shop_orders"].filter(F.col(PURCHASED) < moment("2024-12-25"))
    )
    assert_same_rows(
        collect_sorted_rows(
            demand_forecast_week(spark, training_shop), "product_id", "forecast_units"
        ),
        [row[:2] for row in forecast],
    )


@BOTH_SHOPS
def test_learned_recommendations(spark, request, shop_name, output_dir):
    shop_dir = request.getfixturevalue(shop_name)
    tables = read_tables(shop_dir)
    unique_ids = {
        row["customer_id"]: row["customer_unique_id"] for row in tables["customers"]
    }
    orders = {
        row["order_id"]: row
        for row in tables["shop_orders"]
        if row["customer_id"] in unique_ids
    }
    products = {row["product_id"] for row in tables["products"]}
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for item in tables["order_items"]:
        if item["order_id"] in orders and item["product_id"] in products:
            order = orders[item["order_id"]]
            (train_purchases if order[PURCHASED] < CUTOFF_TIME else holdout_purchases)[
                unique_ids[order["customer_id"]]
            ].add(item["product_id"])
    recommendations = defaultdict(list)
    for customer, *entry in collect_sorted_rows(
        learned_customer_recommendations(spark, shop_dir, output_dir)
    ):
        recommendations[customer].append(entry)

    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    expected_metrics = Counter()
    for customer, purchased in train_purchases.items():
        eligible = [product for product in best_sellers if product not in purchased]
        ranks, recommended, scores = (
            zip(*recommendations[customer]) if eligible else ((), (), ())
        )
        assert ranks == tuple(range(1, min(10, len(eligible)) + 1)) and list(
            scores
        ) == sorted(scores, reverse=True)
        assert len(set(recommended) & set(eligible)) == len(recommended)
        new_purchases = holdout_purchases[customer] - purchased
        expected_metrics.update(
            test_persons=bool(new_purchases),
            hits=bool(new_purchases & set(recommended)),
            best_seller_hits=bool(new_purchases & set(eligible[:10])),
        )
    assert (
        set(recommendations) <= set(train_purchases)
        and metrics(spark, output_dir) == expected_metrics
    )
    assert (
        expected_metrics["hits"] > 1.2 * expected_metrics["best_seller_hits"]
        or shop_name == "odd_shop"
    )


def test_wholesalers_do_not_cause_product_pair_explosion(
    spark, tmp_path, output_dir, many_slices
):
    catalogue = [f"p{number:03d}" for number in range(400)]
    baskets = {"depot": catalogue, "outlet": catalogue, "shopper": ["p200"]}
    shop_dir = write_shop(
        tmp_path / "shop",
        products=[{"product_id": product} for product in catalogue],
        customers=[
            {"customer_id": buyer, "customer_unique_id": buyer} for buyer in baskets
        ],
        shop_orders=[
            {"order_id": buyer, "customer_id": buyer, PURCHASED: datetime(2024, 1, 1)}
            for buyer in baskets
        ],
        order_items=items_of(baskets),
    )
    recommendations_df = learned_customer_recommendations(spark, shop_dir, output_dir)
    assert collect_sorted_rows(recommendations_df, "customer_unique_id", "rank") == [
        ("shopper", rank) for rank in range(1, 11)
    ]
    group_sizes = Counter(
        group
        for group, _ in collect_sorted_rows(
            Store(spark, output_dir).read(TASTES), "group", "product_id"
        )
    )
    del group_sizes["around p200"]
    assert len(group_sizes) <= HASH_FUNCTIONS + 1 and set(group_sizes.values()) == {
        len(catalogue)
    }


def test_recommender_associates_first_and_last_products_in_history(spark, tmp_path):
    baskets = {
        **{f"fan {n}": "abcde" for n in range(5)},
        **{f"other {n}": "xyz" for n in range(6)},
        "new": "a",
    }
    shop_dir = write_shop(
        tmp_path,
        products=[{"product_id": product} for product in "abcdexyz"],
        customers=[
            {"customer_id": buyer, "customer_unique_id": buyer} for buyer in baskets
        ],
        shop_orders=[
            {"order_id": buyer, "customer_id": buyer, PURCHASED: datetime(2024, 1, 1)}
            for buyer in baskets
        ],
        order_items=items_of(baskets),
    )
    recommendations_df = learned_customer_recommendations(
        spark, shop_dir, limit=4, prior_buyers=0
    )
    assert collect_sorted_rows(
        recommendations_df.filter("customer_unique_id = 'new'"), "rank", "product_id"
    ) == list(enumerate("bcde", 1))


def test_recommender_limits_customer_id_shuffles(spark, tmp_path):
    assert (
        1
        < measure_shuffles_per_id(
            spark, tmp_path, learned_customer_recommendations, "customer_unique_id"
        )
        < 4
    )


def test_head_and_block_strategies_return_same_recommendations(
    spark, odd_shop, monkeypatch
):
    head_result = collect_sorted_rows(learned_customer_recommendations(spark, odd_shop))
    monkeypatch.setattr("tillhouse.models.tastes.HEAD_PLACES", 0)
    assert head_result and head_result == collect_sorted_rows(
        learned_customer_recommendations(spark, odd_shop)
    )


def test_clusters_are_compact(spark, sample_shop, output_dir):
    clusters_pdf = rfm_clusters(spark, sample_shop, output_dir).toPandas()
    features = np.column_stack(
        [
            clusters_pdf.recency,
            np.log(clusters_pdf.frequency),
            np.log1p(clusters_pdf.monetary.astype(float)),
        ]
    )
    features, labels = (features - features.mean(axis=0)) / features.std(
        axis=0
    ), clusters_pdf.cluster_id.to_numpy() - 1
    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) > 0.97
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        < 0.35 * (features**2).sum()
    )
    profiles = collect_sorted_rows(
        Store(spark, output_dir).read(PROFILES),
        "cluster_id",
        "customer_count",
        "avg_monetary",
    )
    assert [row[:2] for row in profiles] == sorted(
        Counter(clusters_pdf.cluster_id).items()
    )
    assert [row[2] for row in profiles] == sorted(
        (row[2] for row in profiles), reverse=True
    )


@pytest.mark.parametrize(
    "job",
    [
        delivery_days_model,
        freight_model,
        negative_review_model,
        demand_forecast_week,
        learned_customer_recommendations,
        rfm_clusters,
    ],
)
def test_models_handle_empty_and_minimal_input(spark, empty_shop, tmp_path, job):
    assert job(spark, empty_shop).isEmpty()
    purchase_times = {"early": CUTOFF_TIME - timedelta(days=9), "late": CUTOFF_TIME}
    shop_dir = write_shop(
        tmp_path,
        customers=[{"customer_id": "c", "customer_unique_id": "u"}],
        products=[{"product_id": "a"}],
        inventory=[{"product_id": "a", "stock_qty": 0, "safety_stock": 0}],
        shop_orders=[
            {
                "order_id": order_id,
                "customer_id": "c",
                "order_status": "delivered",
                PURCHASED: time,
                DELIVERED: time,
            }
            for order_id, time in purchase_times.items()
        ],
        order_items=items_of(dict.fromkeys(purchase_times, "a")),
        order_reviews=[
            {"review_id": order_id, "order_id": order_id, "review_score": 5}
            for order_id in purchase_times
        ],
    )
    rows = collect_sorted_rows(job(spark, shop_dir))
    assert len(rows) == (job is not learned_customer_recommendations)
    assert all(value is not None and value == value for row in rows for value in row)


def test_routes_use_nearest_hub_with_sufficient_history(spark, tmp_path):
    # All locations share a meridian, so each degree of latitude is 111 km. Transit takes one day per degree.
    latitudes = {"far": -30, "hub": -5, "untried": -1, "slow": 0, "fast": -28}
    shipments = (
        [("far", "slow")] * 4
        + [("hub", "slow"), ("far", "fast"), ("hub", "fast")] * 2
        + [("untried", "slow")]
    )
    destination_delays = {"slow": 10, "fast": 1}

    def build_location_rows(prefix: str) -> list[dict]:
        return [
            {
                f"{prefix}_{name}": location
                for name in ("id", "zip_code_prefix", "state")
            }
            for location in latitudes
        ]

    shop_dir = write_shop(
        tmp_path,
        geolocation=[
            {
                "geolocation_zip_code_prefix": location,
                "geolocation_lat": lat,
                "geolocation_lng": -50,
            }
            for location, lat in latitudes.items()
        ],
        customers=build_location_rows("customer"),
        sellers=[
            *build_location_rows("seller"),
            {"seller_id": "without coordinates", "seller_state": "far"},
        ],
        shop_orders=[
            {
                "order_id": str(number),
                "customer_id": destination,
                "order_status": "delivered",
                PURCHASED: CUTOFF_TIME,
                DELIVERED: CUTOFF_TIME
                + timedelta(
                    days=abs(latitudes[origin] - latitudes[destination])
                    + destination_delays[destination]
                ),
            }
            for number, (origin, destination) in enumerate(shipments)
        ],
        order_items=[
            item
            for n, (origin, _) in enumerate(shipments)
            for item in items_of({str(n): "a"}, seller_id=origin)
        ]
        + items_of({"0": "a"}, seller_id="without coordinates"),
    )
    assert collect_sorted_rows(delivery_route_plan(spark, shop_dir)) == sort_rows(
        [(1, "far", "hub", "slow", 5, 3336.0, 2780.0, 556.0, 40.0, 15.0, 125.0)]
    )
