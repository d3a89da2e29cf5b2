"""Size-limited samples for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tillhouse.llm.columns import coalesce_empty
from tillhouse.operators.sampling import uniform_sample


def sample_texts(
    docs: DataFrame, text: str, key: str, sample_size: int, seed: int
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` keys and return one text per key. Sampling reads only the key column."""
    texts = docs.select(col(key).alias("key"), coalesce_empty(text).alias("text"))
    sampled_keys = uniform_sample(
        texts.select("key").dropna(), ["key"], sample_size, seed
    )
    return (
        texts.join(broadcast(sampled_keys), "key", "left_semi")
        .groupBy("key")
        .agg(F.min("text").alias("text"))
    )
