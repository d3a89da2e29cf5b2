"""Segment customers by k-means clustering on RFM metrics rather than by fixed quintiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    lit,
    log,
    log1p,
    row_number,
    stddev_pop,
    struct,
)

from tillhouse.functions.arithmetic import money_mean
from tillhouse.models.training import feature_vector
from tillhouse.reports.customers import buyer_measures
from tillhouse.session import run_in_parallel
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.store import Replace, Store

MEMBERS = "customer_clusters"
PROFILES = "cluster_profiles"
# k-means can converge to a local optimum, so keep the best of several initialisations.
NUM_INITS = 3


def _standardised_features(buyers: DataFrame) -> list[Column]:
    """Return z-scores of recency, log frequency and log monetary value, dropping constant features."""
    features = [col("recency"), log("frequency"), log1p("monetary")]
    stat_exprs = [
        struct(avg(feature), stddev_pop(feature), F.min(feature) < F.max(feature))
        for feature in features
    ]
    stats = buyers.agg(*stat_exprs).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(features, stats)
        if has_variance
    ]


def rfm_clusters(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    clusters: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster the buyers by recency, frequency and spending with k-means, and publish each cluster's size and means.

    Cluster 1 has the highest average spend per person.
    """
    store = Store.for_job(spark, output_dir, "customer-clusters")
    buyers = Shop.open(spark, source).shared(buyer_measures)
    features = _standardised_features(buyers)
    if not features:
        assignments = buyers.withColumn("prediction", lit(0))
    else:
        examples = buyers.select("*", feature_vector(features))
        estimators = [
            KMeans(k=clusters, seed=seed + i, maxIter=40, tol=0.01)
            for i in range(NUM_INITS)
        ]
        models = run_in_parallel(
            spark, lambda estimator: estimator.fit(examples), estimators
        )
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(examples)
    spend_rank = row_number().over(
        Window.orderBy(desc("avg_monetary"), "avg_recency", "prediction")
    )
    profiles_part = store.write(
        PROFILES,
        assignments.groupBy("prediction")
        .agg(
            count("*").alias("customer_count"),
            avg("recency").alias("avg_recency"),
            avg("frequency").alias("avg_frequency"),
            money_mean("monetary").alias("avg_monetary"),
        )
        .select(spend_rank.alias("cluster_id"), "*"),
    )
    members = assignments.join(
        broadcast(profiles_part.read(spark)), "prediction"
    ).select(*buyers.columns, "cluster_id")
    output_cols = [name for name in profiles_part.schema.names if name != "prediction"]
    store.publish(
        Replace(MEMBERS, members),
        Replace(PROFILES, profiles_part.narrowed(output_cols)),
    )
    return store.read(MEMBERS)
