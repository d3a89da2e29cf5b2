"""Predict delivery time per order and freight cost per item.

Both models are linear regressions on a log-transformed target. They train in a single pass, are robust to
occasional outliers, and predict closer to the median than the mean, which suits an absolute error metric.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    struct,
    when,
)

from tillhouse.functions.dates import shipping_days
from tillhouse.models.training import (
    CUTOFF,
    MODEL_PATH,
    before,
    feature_vector,
    publish_with_metrics,
    train_and_score,
    add_target_encodings,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.reports.estimates import RANK_ACCURACY
from tillhouse.reports.geography import located, seller_to_customer_km
from tillhouse.schema import DELIVERED, PURCHASED
from tillhouse.session import materialize
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.store import Store

RIDGE = 1e-4
# Volumetric weight divisor that carriers use to bill bulky parcels.
CM3_PER_GRAM = 6


def _distance_features() -> list[Column]:
    scaled_distance = col("km") / 1000
    return [scaled_distance, log1p(2 * scaled_distance), scaled_distance.isNull()]


def _train_and_publish(
    store: Store,
    table: str,
    df: DataFrame,
    features: Sequence[Column],
    output_cols: Sequence[str],
    prediction_col: str,
) -> DataFrame:
    """Train a regression on ``label`` and publish its predictions with error metrics.

    The last column in ``output_cols`` is the target, and ``label`` must be its ``log1p``.
    """
    actual = col(output_cols[-1]).cast("double")
    examples = materialize(
        df.select(*output_cols, "learning", "label", feature_vector(features))
    )
    scored, model_path = train_and_score(
        examples, LinearRegression(regParam=RIDGE, solver="normal"), store
    )
    if scored is None:
        scored = examples.withColumn("prediction", lit(0.0))
    train_df = examples.filter("learning")
    train_median, train_max = train_df.agg(
        percentile_approx(actual, 0.5, RANK_ACCURACY), F.max(actual)
    ).first()
    prediction = greatest(least(expm1("prediction"), lit(train_max or 0.0)), lit(0.0))
    predictions_part = store.write(
        table, scored.select(*output_cols, F.round(prediction, 4).alias(prediction_col))
    )
    metrics = predictions_part.read(store.spark).agg(
        count("*").alias("scored_rows"),
        avg(F.abs(actual - col(prediction_col))).alias("mean_absolute_error"),
        avg(F.abs(actual - lit(train_median))).alias("median_baseline_error"),
    )
    publish_with_metrics(
        store,
        table,
        predictions_part,
        metrics.first().asDict(),
        **{MODEL_PATH: model_path},
    )
    return store.read(table)


def delivery_days_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Predict delivery days for delivered orders placed on or after ``cutoff``, using data known at purchase time.

    Features are the distance from the order's farthest seller and target encodings of that seller and the
    customer's state.
    """
    shop = Shop.open(spark, source)
    delivered = shop.delivered_orders.filter(col(DELIVERED) >= col(PURCHASED))
    orders = lookup_join(
        delivered, located(shop, "customer"), "customer_id", "left"
    ).select(
        "order_id",
        "customer_state",
        "customer_lat",
        "customer_lng",
        shipping_days().alias("actual_days"),
        before(cutoff).alias("learning"),
    )
    # Add a null-seller row to retain orders without items. An outer join would too, but couldn't split a skewed order.
    order_sellers = shop["order_items"].select("order_id", "seller_id").distinct()
    order_sellers = order_sellers.unionByName(
        delivered.select("order_id"), allowMissingColumns=True
    )
    shipments = lookup_join(
        lookup_join(order_sellers, orders, "order_id"),
        located(shop, "seller"),
        "seller_id",
        "left",
    )
    farthest = F.max(struct(seller_to_customer_km().alias("km"), "seller_id"))
    df = materialize(
        shipments.groupBy("order_id", "customer_state", "actual_days", "learning")
        .agg(farthest.km.alias("km"), farthest.seller_id.alias("seller_id"))
        .withColumns({"label": log1p("actual_days"), "reach": log1p(col("km") / 500)})
    )
    # Encode distance as well as delivery days, so the model can tell slow sellers and states from remote ones.
    encoded = add_target_encodings(
        df, ["customer_state", "seller_id"], ["label", "reach"]
    )
    encodings = [col(name) for name in encoded.columns if name not in df.columns]
    features = [
        *_distance_features(),
        *encodings,
        when(col("km").isNull(), col("customer_state_reach")),
    ]
    store = Store.for_job(spark, output_dir, "delivery-model")
    return _train_and_publish(
        store,
        "delivery_predictions",
        encoded,
        features,
        ["order_id", "actual_days"],
        "predicted_days",
    )


def freight_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Predict freight cost for items purchased on or after ``cutoff``, using billable weight, distance and price."""
    shop = Shop.open(spark, source)
    orders = lookup_join(
        shop["shop_orders"], located(shop, "customer"), "customer_id", "left"
    )
    items = lookup_join(
        lookup_join(shop.items, orders, "order_id"),
        shop["products"],
        "product_id",
        "left",
    )
    df = lookup_join(items, located(shop, "seller"), "seller_id", "left").withColumns(
        {
            "km": seller_to_customer_km(),
            "learning": before(cutoff),
            "label": log1p("freight_value"),
        }
    )

    def positive_or_null(name: str) -> Column:
        return when(col(name) > 0, col(name).cast("double"))

    actual_weight = positive_or_null("product_weight_g")
    volumetric_weight = (
        positive_or_null("product_length_cm")
        * positive_or_null("product_height_cm")
        * positive_or_null("product_width_cm")
        / CM3_PER_GRAM
    )
    billable_weight = greatest(actual_weight, volumetric_weight)
    log_billable_weight = log1p(billable_weight / 4000)
    features = [
        *_distance_features(),
        log_billable_weight,
        log1p(billable_weight / 500),
        log1p(actual_weight / 4000),
        log_billable_weight * log1p(col("km") / 500),
        when(col("km").isNull(), log_billable_weight),
        col("km").isNull() & (col("seller_state") == col("customer_state")),
        actual_weight.isNull(),
        billable_weight.isNull(),
        log1p("price"),
    ]
    store = Store.for_job(spark, output_dir, "freight-model")
    output_cols = ["order_id", "order_item_id", "freight_value"]
    return _train_and_publish(
        store, "freight_predictions", df, features, output_cols, "predicted_freight"
    )
