"""Shared model utilities: time-based train/test split, target encoding, training, persistence and scoring."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, when

from tillhouse.functions.arithmetic import coalesce_zero
from tillhouse.functions.dates import moment
from tillhouse.operators.frames import create_local_df
from tillhouse.operators.joins import lookup_join
from tillhouse.schema import PURCHASED
from tillhouse.sources.store import Change, ParquetPart, Replace, Store

logger = logging.getLogger(__name__)

# Models are trained on purchases before this date and evaluated on the rest.
CUTOFF = "2024-09-01"
METRICS = "metrics"
# Store metadata key for the path of the model that produced the predictions.
MODEL_PATH = "model_path"
# Target encoding smoothing: a pseudo-count that shrinks rare keys towards the global mean.
PRIOR_WEIGHT = 8


def before(cutoff: str) -> Column:
    return col(PURCHASED) < moment(cutoff)


def add_target_encodings(
    df: DataFrame, keys: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Add a ``<key>_<target>`` column per key and target: the key's smoothed mean deviation from the global mean.

    Only training (``learning``) rows contribute, and each row's own value is excluded (leave-one-out) to avoid target
    leakage. Unseen keys are encoded as 0. ``df`` is read several times, so it should be materialized.
    """
    train_targets = {target: when(col("learning"), col(target)) for target in targets}
    means = df.agg(
        *[avg(column).alias(target) for target, column in train_targets.items()]
    ).first()
    residuals = {
        target: column - lit(means[target]).cast("double")
        for target, column in train_targets.items()
    }
    encoded = df
    for key in keys:
        totals = df.groupBy(key).agg(
            *[
                F.sum(column).alias(f"_sum_{target}")
                for target, column in residuals.items()
            ],
            *[
                count(column).alias(f"_cases_{target}")
                for target, column in residuals.items()
            ],
        )
        encodings = {
            f"{key}_{target}": (
                coalesce_zero(f"_sum_{target}") - coalesce_zero(residual)
            )
            / (
                col(f"_cases_{target}")
                - residual.isNotNull().cast("int")
                + PRIOR_WEIGHT
            )
            for target, residual in residuals.items()
        }
        encoding_cols = [
            coalesce_zero(encoding).alias(name) for name, encoding in encodings.items()
        ]
        encoded = lookup_join(encoded, totals, key, "left").select(
            *encoded.columns, *encoding_cols
        )
    return encoded


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble features into a vector, filling nulls with 0. Pair nullable features with a missing-value indicator."""
    return array_to_vector(
        array(*[coalesce_zero(feature.cast("double")) for feature in features])
    ).alias("features")


def train_and_score(
    examples: DataFrame, estimator: Estimator, store: Store
) -> tuple[DataFrame | None, str | None]:
    """Fit on the training (``learning``) rows, save the model, and score the test rows with the reloaded model.

    ``examples`` must have ``features`` and ``label`` columns and should be materialized. Returns the scored rows and
    the model path, or ``(None, None)`` if there is no training data.
    """
    train_df = examples.filter("learning")
    if train_df.isEmpty():
        return None, None
    model = estimator.fit(train_df)
    model_path = f"{store.path}/model/{uuid.uuid4().hex}"
    model.save(model_path)
    return (
        type(model).load(model_path).transform(examples.filter(~col("learning"))),
        model_path,
    )


def publish_with_metrics(
    store: Store,
    table: str,
    results: ParquetPart,
    metrics: Mapping[str, float | None],
    *more: Change,
    **marks,
) -> None:
    """Log a model's evaluation metrics and publish them together with its results."""
    logger.info(
        "%s: %s",
        table,
        ", ".join(f"{name} = {value}" for name, value in metrics.items()),
    )
    rows = [
        (name, None if value is None else float(value))
        for name, value in metrics.items()
    ]
    metrics_df = create_local_df(store.spark, rows, "metric string, value double")
    store.publish(Replace(table, results), Replace(METRICS, metrics_df), *more, **marks)
