"""Predict which orders are likely to receive a negative review."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
)

from tillhouse.functions.dates import calendar_days_between, shipping_days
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
from tillhouse.reports.reviews import order_review_totals
from tillhouse.schema import DELIVERED
from tillhouse.session import materialize
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.store import Store

RISKS = "review_risks"
RISK_PLACES = 4


def compute_roc_auc(risks: DataFrame) -> float | None:
    """Compute ROC AUC: the probability that an order with a negative review has a higher ``risk`` than one without.

    Ties count as half. Risk scores are rounded, so the exact AUC can be computed from a histogram of bounded size.
    """
    histogram = risks.groupBy("risk").agg(
        count_if("is_negative").cast("double").alias("negative"),
        count_if(~col("is_negative")).alias("other"),
    )
    others_below = F.sum("other").over(Window.orderBy("risk")) - col("other") / 2
    concordant_pairs = histogram.withColumn("wins", col("negative") * others_below)
    return concordant_pairs.agg(
        try_divide(F.sum("wins"), F.sum("negative") * F.sum("other"))
    ).first()[0]


def _build_examples(shop: Shop, cutoff: str) -> DataFrame:
    is_negative = col("negative") > 0
    orders = materialize(
        shop["shop_orders"]
        .join(order_review_totals(shop), "order_id")
        .select(
            "order_id",
            is_negative.alias("is_negative"),
            is_negative.cast("double").alias("label"),
            before(cutoff).alias("learning"),
            "order_status",
            shipping_days().alias("days"),
            calendar_days_between("order_estimated_delivery_date", DELIVERED).alias(
                "days_late"
            ),
            (col(DELIVERED) > col("order_estimated_delivery_date")).alias("is_late"),
        )
    )
    order_products = shop["order_items"].select("order_id", "product_id").distinct()
    labelled_products = materialize(
        lookup_join(
            order_products, orders.select("order_id", "label", "learning"), "order_id"
        )
    )
    product_features = (
        add_target_encodings(labelled_products, ["product_id"], ["label"])
        .withColumnRenamed("product_id_label", "record")
        .groupBy("order_id")
        .agg(
            F.max("record").alias("worst"),
            avg("record").alias("typical"),
            count("*").alias("products"),
        )
    )
    is_late = col("is_late")
    features = [
        ~col("order_status").eqNullSafe("delivered") & col("days").isNull(),
        col("order_status") == "canceled",
        is_late,
        when(is_late, log1p("days_late")),
        log1p(greatest("days", lit(0))),
        col("worst"),
        col("typical"),
        log1p("products"),
    ]
    enriched_orders = orders.join(product_features, "order_id", "left")
    return materialize(
        enriched_orders.select(
            "order_id", "is_negative", "label", "learning", feature_vector(features)
        )
    )


def negative_review_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Score reviewed orders placed on or after ``cutoff`` for the risk of a one- or two-star review.

    Fits a logistic regression on delivery status, lateness and the review history of the order's products before
    the cutoff. If there is no training data, every risk defaults to 0.5.
    """
    store = Store.for_job(spark, output_dir, "review-model")
    examples = _build_examples(Shop.open(spark, source), cutoff)
    scored, model_path = train_and_score(
        examples, LogisticRegression(family="binomial", regParam=0.01, tol=1e-5), store
    )
    if scored is None:
        predictions = examples.withColumn("risk", lit(0.5))
    else:
        predictions = scored.withColumn(
            "risk", F.round(vector_to_array("probability")[1], RISK_PLACES)
        )
    risks_part = store.write(
        RISKS, predictions.select("order_id", "is_negative", "risk")
    )
    metrics = {"area_under_roc": compute_roc_auc(risks_part.read(spark))}
    publish_with_metrics(store, RISKS, risks_part, metrics, **{MODEL_PATH: model_path})
    return store.read(RISKS)
