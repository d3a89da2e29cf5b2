"""Extract the main text of web pages, removing boilerplate with a minimum cut.

A classifier scores each block with its log odds of being content, which set its capacity from the source or to the
sink. Edges connect blocks that are consecutive or share a container, and are stronger for blocks that are closer in
the DOM tree. The cut therefore keeps a short line inside an article and drops a long one inside a menu.

HTML parsing and max flow run in Python UDFs. Features, costs, edge weights and the final text are Spark expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_repeat,
    arrow_udf,
    col,
    exists,
    greatest,
    length,
    lit,
    log,
    make_valid_utf8,
    posexplode,
    right,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from tillhouse.llm.columns import coalesce_empty, pack_columns, unpack_columns
from tillhouse.llm.html_blocks import BLOCK_SCHEMA, page_blocks
from tillhouse.llm.min_cut import minimum_cut
from tillhouse.llm.samples import sample_texts

# Default weights before fitting, as the log odds of content per unit of each feature.
PRIOR_WEIGHTS = {
    "bias": -3.0,
    "log_length": 0.3,
    "ends_sentence": 0.5,
    "heading": 1.0,
    "link_share": -1.0,
    "in_core": 4.0,
    "in_main": 3.0,
    "beside_main": -4.0,
    "furniture": -20.0,
}
_MARKUP_FEATURES = ("in_main", "beside_main", "furniture")

SAMPLE_PAGES = 200
SAMPLE_BLOCKS = 5000
ADJACENCY = 4.0
SAME_CONTAINER = 1.25

_PRIOR_STRENGTH = 0.05
_NEWTON_STEPS = 25
_CAPACITY_PER_UNIT = 1000


def _parse_blocks(html_col: Column | str) -> Column:
    spark_type = ArrayType(StructType.fromDDL(BLOCK_SCHEMA))

    @arrow_udf(spark_type)
    def parse(pages: pa.Array) -> pa.Array:
        return pa.array(
            (page_blocks(page.as_py()) for page in pages), to_arrow_type(spark_type)
        )

    # Mark the UDF nondeterministic so Spark doesn't inline it into a downstream filter and parse every page twice.
    return parse.asNondeterministic()(make_valid_utf8(coalesce_empty(html_col)))


def _extract_features(blocks: Column) -> Column:
    """Return one struct per block with the features named in ``PRIOR_WEIGHTS``."""

    def build_features(block: Column, page_has_main: Column) -> Column:
        link_density = block["link_chars"] / length(block["text"])
        features = {
            "bias": lit(1),
            "log_length": log(length(block["text"])),
            "ends_sentence": right(block["text"], lit(1)).isin(list('.!?…"”。')),
            "link_share": link_density,
            "beside_main": page_has_main & ~block["in_main"],
            **{name: block[name] for name in ("heading", "furniture")},
            # Discount these features by link density, because menus also appear inside articles.
            **{
                name: block[name].cast("int") * (1 - link_density)
                for name in ("in_core", "in_main")
            },
        }
        return struct(
            *[features[name].cast("double").alias(name) for name in PRIOR_WEIGHTS]
        )

    def is_article_block(block: Column) -> Column:
        """Require core content or an unlinked heading as well as article markup, which teasers may also have."""
        is_title = block["heading"] & (block["link_chars"] == 0)
        return block["in_main"] & ~block["furniture"] & (block["in_core"] | is_title)

    has_main = exists(blocks, is_article_block)
    return zip_with(blocks, array_repeat(has_main, size(blocks)), build_features)


def fit_block_weights(
    pages: DataFrame,
    html_col: str = "html",
    key_col: str = "page_id",
    sample_pages: int = SAMPLE_PAGES,
    sample_blocks: int = SAMPLE_BLOCKS,
    seed: int = 0,
) -> dict[str, float]:
    """Fit the block classifier to a crawl, using at most ``sample_blocks`` blocks from at most ``sample_pages`` pages.

    No manual labels are needed. Markup hints provide weak labels for a logistic regression over the other features,
    which classify blocks that have no hints. The weights are regularized toward ``PRIOR_WEIGHTS``, which are returned
    unchanged if there are no training examples.
    """
    blocks_df = sample_texts(pages, html_col, key_col, sample_pages, seed).select(
        "key", _parse_blocks("text").alias("blocks")
    )
    features_df = blocks_df.select(
        "key",
        posexplode(_extract_features(col("blocks"))).alias("block_no", "features"),
    )
    labeled_df = features_df.select("key", "block_no", "features.*").filter(
        greatest(*_MARKUP_FEATURES) > 0
    )
    rows = (
        labeled_df.orderBy(xxhash64(lit(seed), "key", "block_no"))
        .limit(sample_blocks)
        .collect()
    )
    if not rows:
        return dict(PRIOR_WEIGHTS)

    trainable_features = [
        name for name in PRIOR_WEIGHTS if name not in _MARKUP_FEATURES
    ]
    design = np.array([[row[name] for name in trainable_features] for row in rows])
    labels = np.array([row.in_main > row.furniture for row in rows])
    weights = prior = np.array([PRIOR_WEIGHTS[name] for name in trainable_features])
    hessian_bound = design.T @ design / (4 * len(rows)) + _PRIOR_STRENGTH * np.eye(
        len(trainable_features)
    )
    for _ in range(_NEWTON_STEPS):
        errors = 1 / (1 + np.exp(-design @ weights)) - labels
        gradient = design.T @ errors / len(rows) + _PRIOR_STRENGTH * (weights - prior)
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return {
        **PRIOR_WEIGHTS,
        **dict(zip(trainable_features, weights.tolist(), strict=True)),
    }


def _cost_to_capacity(cost: Column) -> Column:
    return F.round(cost * _CAPACITY_PER_UNIT).cast("int")


def _classify_blocks(
    blocks: Column,
    weights: Mapping[str, float],
    adjacency: float,
    same_container: float,
) -> Column:
    """Return a boolean array indicating which blocks are content."""
    sibling_weight = round(same_container * _CAPACITY_PER_UNIT)

    def label_blocks(
        gains: list[int], edge_weights: list[int], siblings: list[int | None]
    ) -> list[bool]:
        edges = [
            (block - 1, block, edge_weights[block])
            for block in range(1, len(edge_weights))
        ]
        edges += [
            (sibling, block, sibling_weight)
            for block, sibling in enumerate(siblings)
            if sibling is not None
        ]
        return minimum_cut(gains, edges)

    @arrow_udf("array<boolean>")
    def min_cut_udf(
        gains: pa.Array, edge_weights: pa.Array, siblings: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                label_blocks,
                gains.to_pylist(),
                edge_weights.to_pylist(),
                siblings.to_pylist(),
            ),
            pa.list_(pa.bool_()),
        )

    def score_block(features: Column) -> Column:
        return _cost_to_capacity(
            sum(features[name] * weight for name, weight in weights.items())
        )

    edge_weights = transform(
        blocks, lambda block: _cost_to_capacity(adjacency / (1 + block["steps"]))
    )
    return min_cut_udf(
        transform(_extract_features(blocks), score_block),
        edge_weights,
        blocks["sibling"],
    )


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    weights: Mapping[str, float] = PRIOR_WEIGHTS,
    adjacency: float = ADJACENCY,
    same_container: float = SAME_CONTAINER,
) -> DataFrame:
    """Add each page's main ``text`` and its ``n_blocks`` and ``n_content_blocks`` counts, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and content blocks are joined in document
    order with a blank line. Null, empty and content-free pages produce an empty string, and a block is dropped if both
    labels have equal cost. Rows are processed independently, so duplicate rows get identical text and empty input
    gives empty output. Existing columns with these names are overwritten.
    """
    blocks = col("blocks")
    labeled_df = pack_columns(pages, blocks=_parse_blocks(html_col)).withColumn(
        "labels", _classify_blocks(blocks, weights, adjacency, same_container)
    )
    content_texts = array_compact(
        zip_with(
            "labels", blocks["text"], lambda is_content, text: when(is_content, text)
        )
    )
    return unpack_columns(
        labeled_df,
        text=array_join(content_texts, "\n\n"),
        n_blocks=size(blocks),
        n_content_blocks=size(content_texts),
    )
