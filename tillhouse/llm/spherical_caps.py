"""Near-duplicate embedding detection: vectors that match the same ``product_code`` filter are compared exactly.

Identical vectors are first deduplicated into one weighted *point*, and each dense cluster of nearly identical points
is collapsed into one *ball* around a pivot. A ball's radius is small enough that all its members are linked. By the
triangle inequality, the pivot also determines their links to anything that isn't near the threshold, so the cost of a
large near-duplicate group is linear in its row count. Only borderline pairs are compared member by member.

A vector matches dozens of filters, many of which differ only in their last codeword. Consecutive filter ids are
therefore grouped into a *bundle*, and a vector is shuffled once per bundle. Bundles are processed in several passes,
each releasing its shuffle files before the next starts, so only a few copies of the data are on disk at any time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    exists,
    forall,
    get,
    lit,
    md5,
    pmod,
    posexplode,
    size,
    sort_array,
    unhex,
    when,
    xxhash64,
)

from tillhouse.functions.arithmetic import coalesce_zero
from tillhouse.llm.product_code import ProductCode, design_code, l2_normalize
from tillhouse.llm.tiles import into_tiles, merge_roots, iter_complete_tiles
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import flag_matches, lookup_join, many_to_many_join
from tillhouse.session import materialize, short_lived_shuffles

THRESHOLD = 0.93
RECALL = 0.98
BLOCK_ROWS = 512
# Minimum number of points with the same nearest filter that counts as a dense cluster.
CROWD = 64
# Target number of filter matches per bundle. A bundle with at least twice as many is split into single filters.
BUNDLE_PASSES = 10_000
# Each pass shuffles about COPIES_PER_PASS copies of the vectors, or SHIFT_ROWS rows if that is more.
# Smaller passes aren't worth the job overhead.
COPIES_PER_PASS = 4
SHIFT_ROWS = 5_000_000

_BUNDLE_KEYS = ["family", "bundle"]
_BUCKET_KEYS = ["family", "first_filter", "width"]
_BALL_COLUMNS = ["ball", "weight", "radius", "family", "vector"]
_DOUBLES = "array<double>"
_MIN_FILTERS = 1024
_DECODE_BATCH_SIZE = 512
# Fraction of the threshold angle. Kept below 0.5 so two balls of one cluster can be linked from their pivots alone.
_MAX_RADIUS = 0.4
# Angular tolerance added to every ball's radius, well above any rounding error.
_MARGIN = 1e-6


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return double-precision unit vectors. Scaling by a power of two first avoids overflow and underflow."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return l2_normalize(
        np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    )


def _cosine(column: str, other: str) -> Column:
    @arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            np.sum(_normalize_vectors(left) * _normalize_vectors(right), axis=1).clip(
                -1, 1
            )
        )

    return cosine.asNondeterministic()(column, other)


def _median_vector(sample_col: str) -> Column:
    """Estimate a cluster's centre as the element-wise median of sampled unit vectors, which is robust to outliers."""

    @arrow_udf(_DOUBLES)
    def median_vector(samples: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.median(_normalize_vectors(sample.values), axis=0)
                for sample in samples
            ],
            pa.list_(pa.float64()),
        )

    return median_vector(sample_col)


def _nearest_filter(code: ProductCode) -> Column:
    @arrow_udf("long")
    def nearest_filter(vectors: pa.Array) -> pa.Array:
        return pa.array(code.best(_normalize_vectors(vectors)))

    return nearest_filter("vector")


def _passed_filters(code: ProductCode) -> Column:
    @arrow_udf("array<long>")
    def passed_filters(vectors: pa.Array, radii: pa.Array) -> pa.Array:
        filter_lists = []
        for batch in (
            slice(start, start + _DECODE_BATCH_SIZE)
            for start in range(0, len(vectors), _DECODE_BATCH_SIZE)
        ):
            row_idx, filter_ids = code.decode(
                _normalize_vectors(vectors[batch]), radii[batch].to_numpy()
            )
            filter_lists.append(
                pa.ListArray.from_arrays(
                    np.r_[0, np.bincount(row_idx).cumsum()], filter_ids
                )
            )
        return pa.concat_arrays(filter_lists)

    return passed_filters("vector", "radius")


def _cluster_into_balls(
    points: DataFrame, threshold: float, crowd: int
) -> tuple[DataFrame, DataFrame]:
    """Return the balls, keyed by their lowest node id, and the points with their ``ball``. Most balls are singletons."""
    cluster_keys = ["family", "nearest"]
    dense_clusters = materialize(
        points.groupBy(*cluster_keys).count().filter(col("count") >= crowd)
    )
    singletons = points.withColumns(
        {"ball": col("node"), "radius": lit(0.0), "ball_weight": col("weight")}
    )
    if dense_clusters.isEmpty():
        return singletons.select(*_BALL_COLUMNS), singletons

    # Estimate each pivot from about ``crowd`` sampled points, then compute its angle to every point in the cluster.
    sampled = lookup_join(points, dense_clusters, cluster_keys).filter(
        pmod(xxhash64("digest"), "count") < crowd
    )
    samples = sampled.groupBy(*cluster_keys).agg(
        sort_array(collect_list("vector")).alias("sample")
    )
    pivots = materialize(
        samples.select(
            *cluster_keys,
            _median_vector("sample")
            .cast(points.schema["vector"].dataType)
            .alias("pivot"),
        )
    )
    with_radius = lookup_join(points, pivots, cluster_keys).withColumn(
        "radius", acos(_cosine("vector", "pivot")) + _MARGIN
    )
    members = materialize(
        with_radius.filter(col("radius") <= _MAX_RADIUS * math.acos(threshold))
    )
    aggregates = (
        F.min("node").alias("ball"),
        F.sum("weight").alias("weight"),
        F.max("radius").alias("radius"),
    )
    balls = materialize(
        members.groupBy(*cluster_keys, col("pivot").alias("vector")).agg(*aggregates)
    )
    assigned = lookup_join(
        members.drop("pivot"),
        balls.select(*cluster_keys, "ball", col("weight").alias("ball_weight")),
        cluster_keys,
    )
    singletons = lookup_join(
        singletons, members.select("digest"), "digest", "left_anti"
    )
    return singletons.select(*_BALL_COLUMNS).unionByName(
        balls.select(*_BALL_COLUMNS)
    ), singletons.unionByName(assigned)


def _shares_earlier_filter(
    passed: pa.ChunkedArray,
    current_filter: int,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
) -> np.ndarray:
    """Return a mask of the row pairs that share a filter below ``current_filter``. Their link is counted there instead."""
    rows = np.union1d(left_rows, right_rows)
    row_filters = passed.take(rows)
    filters, col_idx = np.unique(
        pc.list_flatten(row_filters).to_numpy(), return_inverse=True
    )
    shared = (np.bincount(col_idx) > 1) & (filters < current_filter)
    incidence = np.zeros((len(rows), shared.sum()), dtype=np.float32)
    row_idx = pc.list_parent_indices(row_filters).to_numpy()
    mask = shared[col_idx]
    incidence[row_idx[mask], shared.cumsum()[col_idx[mask]] - 1] = 1
    return (
        incidence[rows.searchsorted(left_rows)]
        @ incidence[rows.searchsorted(right_rows)].T
        > 0
    )


def _iter_filter_groups(
    rows: pa.Table, bounds: np.ndarray
) -> Iterator[tuple[int, np.ndarray, slice, slice]]:
    """For each tile and filter, yield the filter id, the matching row indices and the two slices of them to compare."""
    filters = pc.list_flatten(rows["filters"]).to_numpy()
    row_idx = pc.list_parent_indices(rows["filters"]).to_numpy()
    in_bucket = filters >= rows["first_filter"].to_numpy()[row_idx]
    filters = filters[in_bucket]
    row_idx = row_idx[in_bucket]
    for start, left_end, right_start, end in bounds[
        bounds[:, 3] - bounds[:, 0] > 1
    ].tolist():
        left = slice(left_end - start)
        right = slice(right_start - start, None)
        first, last = row_idx.searchsorted([start, end])
        order = first + np.argsort(filters[first:last], kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(filters[order])) + 1):
            if len(group) > 1:
                yield filters[group[0]], row_idx[group], left, (
                    left if right_start < left_end else right
                )


def _compare_tiles(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    angle = math.acos(threshold)
    for rows, bounds in iter_complete_tiles(batches, _BUCKET_KEYS):
        unit_vectors = _normalize_vectors(rows["vector"])
        weights = rows["weight"].to_numpy()
        radii = rows["radius"].to_numpy()
        min_cosine = math.cos(min(angle + 2 * radii.max(), math.pi)) - _MARGIN
        roots = np.arange(len(rows))
        link_counts = np.zeros(len(rows), dtype=np.int64)
        borderline = []
        for filter_id, members, left, right in _iter_filter_groups(rows, bounds):
            member_vectors = unit_vectors[members]
            cosines = member_vectors[left] @ member_vectors[right].T
            left_rows = members[left]
            right_rows = members[right]
            candidates = (cosines >= min_cosine) & (left_rows[:, None] < right_rows)
            if not candidates.any():
                continue
            left_idx = candidates.any(axis=1)
            right_idx = candidates.any(axis=0)
            left_rows = left_rows[left_idx]
            right_rows = right_rows[right_idx]
            cosines = cosines[left_idx][:, right_idx]
            candidates = candidates[left_idx][:, right_idx] & ~_shares_earlier_filter(
                rows["filters"], filter_id, left_rows, right_rows
            )
            if not candidates.any():
                continue
            radius_sum = radii[left_rows, None] + radii[right_rows]
            linked = candidates & (
                cosines
                >= np.where(radius_sum > 0, np.cos(angle - radius_sum), threshold)
            )
            link_counts[left_rows] += linked @ weights[right_rows]
            link_counts[right_rows] += weights[left_rows] @ linked
            left_idx, right_idx = np.nonzero(linked)
            roots = merge_roots(roots, left_rows[left_idx], right_rows[right_idx])
            left_idx, right_idx = np.nonzero(
                candidates
                & ~linked
                & (radius_sum > 0)
                & (cosines >= np.cos(angle + radius_sum))
            )
            borderline.extend(
                zip(left_rows[left_idx], right_rows[right_idx], strict=True)
            )
        ball_ids = rows["ball"]
        pairs = np.array(borderline, dtype=np.int64).reshape(-1, 2)
        confirmed = pa.table(
            {"ball": ball_ids, "other": ball_ids.take(roots), "links": link_counts}
        ).filter(link_counts > 0)
        unresolved = pa.table(
            [*map(ball_ids.take, pairs.T), pa.nulls(len(pairs), pa.int64())],
            confirmed.column_names,
        )
        yield from pa.concat_tables([confirmed, unresolved]).to_batches()


def _replicate_to_bundles(
    decoded: DataFrame, width: int, block_rows: int
) -> tuple[DataFrame, int]:
    """Replicate each ball to every bundle of ``width`` filters in which it has a match. Return the copies and their count.

    Each copy carries the ball's ``filters`` up to the end of the bundle. A bundle is split into single filters if it
    is too large for one task or contains a filter that needs several tiles.
    """
    matches = decoded.select("*", posexplode("filters").alias("position", "filter"))
    matches = matches.withColumn("bundle", col("filter") - col("filter") % width)
    prefix_length = col("position") + 1
    is_last = coalesce(
        get("filters", prefix_length) >= col("bundle") + width, lit(True)
    )
    filter_counts = matches.groupBy(*_BUNDLE_KEYS, "filter").agg(
        count("*").alias("passes"), count_if(is_last).alias("lasts")
    )
    is_full = (F.max("passes") > block_rows) | (F.sum("passes") >= 2 * BUNDLE_PASSES)
    copies = when(is_full, F.sum("passes")).otherwise(F.sum("lasts"))
    bundles = materialize(
        filter_counts.groupBy(*_BUNDLE_KEYS).agg(
            is_full.alias("is_full"), copies.alias("copies")
        )
    )

    flagged = flag_matches(
        matches, materialize(bundles.filter("is_full").select(*_BUNDLE_KEYS)), "is_full"
    )
    replicated = flagged.filter(col("is_full") | is_last).select(
        *_BALL_COLUMNS,
        "bundle",
        when(col("is_full"), col("filter"))
        .otherwise(col("bundle"))
        .alias("first_filter"),
        when(col("is_full"), 1).otherwise(width).cast("long").alias("width"),
        F.slice("filters", 1, prefix_length).alias("filters"),
    )
    return replicated, bundles.agg(F.sum("copies")).first()[0] or 0


def _count_passes(balls: int, copies: int) -> int:
    return math.ceil((copies or 1) / max(COPIES_PER_PASS * balls, SHIFT_ROWS))


def _compare_balls(
    balls: DataFrame, code: ProductCode, threshold: float, block_rows: int
) -> DataFrame:
    """Compare balls that share a filter and return (``ball``, ``other``) edges, counting each link once.

    A row with null ``links`` marks a borderline pair instead.
    """
    decoded = materialize(balls.withColumn("filters", _passed_filters(code)))
    # There are as many filters as rows in the largest family, so filters per ball approximates balls per filter.
    num_balls, balls_per_filter = decoded.agg(count("*"), avg(size("filters"))).first()
    replicated, copies = _replicate_to_bundles(
        decoded, math.ceil(BUNDLE_PASSES / (balls_per_filter or 1)), block_rows
    )
    schema = (
        balls.select("ball", "ball", "weight")
        .toDF("ball", "other", "links")
        .schema.toNullable()
    )
    num_passes = _count_passes(num_balls, copies)

    def run_pass(pass_index: int) -> DataFrame:
        pass_rows = replicated.filter(
            pmod(xxhash64(*_BUNDLE_KEYS), num_passes) == pass_index
        ).drop("bundle")
        tiles = into_tiles(pass_rows, _BUCKET_KEYS, "ball", block_rows * col("width"))
        pairs = tiles.mapInArrow(partial(_compare_tiles, threshold), schema)
        by_pair = pairs.groupBy(
            "ball", "other", col("links").isNull().alias("is_borderline")
        )
        return materialize(by_pair.agg(F.sum("links").alias("links")))

    return union_all(map(run_pass, range(num_passes)))


def _compare_members(
    borderline: DataFrame, points: DataFrame, threshold: float
) -> DataFrame:
    """Compare borderline ball pairs point by point, and count each point's ``links`` to the ``other`` ball."""
    mirrored_pairs = borderline.select("ball", "other").union(
        borderline.select("other", "ball")
    )
    left_points = materialize(
        many_to_many_join(
            points.select("ball", "digest", "vector"), mirrored_pairs, "ball"
        )
    )
    right_points = points.select("ball", "vector", "weight").toDF(
        "other", "other_vector", "links"
    )
    linked = many_to_many_join(left_points, right_points, "other").filter(
        _cosine("vector", "other_vector") >= threshold
    )
    return materialize(
        linked.groupBy("digest", "ball", "other").agg(F.sum("links").alias("links"))
    )


def _group_points(
    points: DataFrame, code: ProductCode, threshold: float, block_rows: int, crowd: int
) -> DataFrame:
    """Return each point's ``digest`` with the ``n_links`` and ``component_id`` of its rows."""
    balls, points = _cluster_into_balls(points, threshold, crowd)
    pairs = _compare_balls(balls, code, threshold, block_rows)
    borderline = pairs.filter("is_borderline")
    edges = pairs.filter(~col("is_borderline")).drop("is_borderline")
    with_counts = lookup_join(
        points, edges.groupBy("ball").agg(F.sum("links").alias("links")), "ball", "left"
    )
    link_count = col("ball_weight") - 1 + coalesce_zero("links")
    if not borderline.isEmpty():
        member_links = _compare_members(borderline, points, threshold)
        with_counts = lookup_join(
            with_counts,
            member_links.groupBy("digest").agg(F.sum("links").alias("more")),
            "digest",
            "left",
        )
        edges = edges.unionByName(member_links.drop("digest"))
        link_count = link_count + coalesce_zero("more")
    grouped = lookup_join(
        with_counts,
        connected_components(edges, "ball", "other").toDF("ball", "component"),
        "ball",
        "left",
    )
    return grouped.select(
        "digest",
        link_count.alias("n_links"),
        coalesce("component", "ball").alias("component_id"),
    )


def embedding_groups(
    vectors: DataFrame,
    vector: str = "embedding",
    key: str = "vec_id",
    within: str | None = None,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    block_rows: int = BLOCK_ROWS,
    crowd: int = CROWD,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (lowest key in its connected component) and ``kept``.

    Vectors are linked if they share a filter and their double-precision cosine similarity is at least ``threshold``.
    A pair exactly at the threshold is found with probability ``recall``; identical vectors are always found. If
    ``within`` is set, only rows with the same value in that column are compared.

    A row has no links if its key or ``within`` is null, or its vector is null, empty or zero, or has a null or
    non-finite component. Vectors of different lengths are not compared. Duplicate rows are linked like any identical
    vectors, and different vectors with the same key share their links. Empty input produces empty output. Other
    columns are ignored.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("need 0 < threshold <= 1 and 0 < recall < 1")
    is_float32 = vectors.schema[vector].dataType.simpleString() == "array<float>"
    blocking_key = col(within) if within else lit(0)
    values = col(vector) if is_float32 else col(vector).cast(_DOUBLES)
    is_finite_nonzero = forall(values, lambda value: F.abs(value) < math.inf) & exists(
        values, lambda value: value != 0
    )
    is_valid = coalesce(
        is_finite_nonzero & blocking_key.isNotNull() & col(key).isNotNull(), lit(False)
    )
    family = concat_ws(" ", size(values), blocking_key.cast("string"))
    digest = when(is_valid, unhex(md5(concat(family, values.cast("string")))))
    rows = vectors.select(key, digest, family, values).toDF(
        "vec_id", "digest", "family", "vector"
    )

    families = rows.groupBy("family").agg(
        count("*").alias("rows"), F.max(size("vector")).alias("dimensions")
    )
    max_family_size, dimensions = families.agg(
        F.max("rows"), F.max("dimensions")
    ).first()
    code = design_code(
        dimensions or 1,
        max(_MIN_FILTERS, max_family_size or 0),
        threshold,
        recall,
        seed,
    )

    by_vector = rows.dropna(subset="digest").groupBy("digest", "family", "vector")
    points = by_vector.agg(F.min("vec_id").alias("node"), count("*").alias("weight"))
    with short_lived_shuffles(vectors.sparkSession):
        points = materialize(points.withColumn("nearest", _nearest_filter(code)))
        grouped = _group_points(points, code, threshold, block_rows, crowd)
    component = coalesce("component_id", "vec_id")
    return lookup_join(
        rows.select("vec_id", "digest"), grouped, "digest", "left"
    ).select(
        "vec_id",
        coalesce_zero("n_links").alias("n_links"),
        component.alias("component_id"),
        col("vec_id").eqNullSafe(component).alias("kept"),
    )
