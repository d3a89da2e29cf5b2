from __future__ import annotations

import math
from unittest import mock

import numpy as np
import pytest

from tests.llm.corpus import connected_components
from tests.support import collect_sorted_rows, settings
from tillhouse.llm import spherical_caps
from tillhouse.llm.product_code import design_code
from tillhouse.llm.spherical_caps import embedding_groups
from tillhouse.operators.frames import create_local_df

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_neighbours(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    components = connected_components(
        range(len(labels)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (key, degree, components[key], components[key] == key)
        for key, degree in enumerate(adjacency.sum(axis=1))
    ]


def create_embeddings_df(spark, vectors: np.ndarray, labels: np.ndarray):
    return create_local_df(
        spark, zip(range(len(labels)), vectors.tolist(), labels.tolist()), SCHEMA
    )


@pytest.mark.parametrize("filters", [1024, 70_000])
def test_list_decoding_finds_exactly_the_filters_above_cap_threshold(filters):
    code = design_code(48, filters, 0.93, 0.9)
    vectors = l2_normalize(np.random.default_rng(1).normal(size=(40, 48)))
    directions = np.zeros((1, 48))
    for codebook in code.codewords:
        directions = (directions[:, None] + codebook).reshape(-1, 48)
    dot_products = vectors @ directions.T
    assert np.allclose(np.linalg.norm(directions, axis=1), 1)
    expected_mask = (dot_products >= code.cap) | (
        dot_products == dot_products.max(axis=1, keepdims=True)
    )
    assert (
        np.array_equal(code.decode(vectors), np.nonzero(expected_mask))
        and expected_mask.mean() < 0.03
    )


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(2)
    centres = l2_normalize(rng.normal(size=(1200, 64)))
    vectors = np.vstack(
        [
            centres,
            generate_neighbours(rng, centres[:600], 0.9301),
            generate_neighbours(rng, centres[600:], 0.9299),
        ]
    )
    degrees = np.array(
        collect_sorted_rows(
            embedding_groups(create_embeddings_df(spark, vectors, np.zeros(2400, int))),
            "vec_id",
            "n_links",
        )
    )[:, 1]
    assert (
        degrees[:600].mean() >= 0.96
        and degrees.max() == 1
        and not degrees[600:1200].any()
    )


def test_dense_clusters_and_chains_match_brute_force_across_batches(spark, monkeypatch):
    tiling_spy = mock.Mock(wraps=spherical_caps.into_tiles)
    monkeypatch.setattr(spherical_caps, "into_tiles", tiling_spy)
    monkeypatch.setattr(spherical_caps, "SHIFT_ROWS", 15_000)
    rng = np.random.default_rng(3)
    centre = l2_normalize(rng.normal(size=(1, 32)))
    plane = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
    chain = (
        np.array([[math.cos(step / 5), math.sin(step / 5)] for step in range(12)])
        @ plane
    )
    clusters = [
        generate_neighbours(rng, centre.repeat(150, axis=0), cosine)
        for cosine in (0.999, 0.98, 0.931)
    ]
    vectors = np.vstack(
        [
            chain,
            chain[:3] * 7,
            *clusters,
            centre.repeat(50, axis=0),
            rng.normal(size=(200, 32)),
        ]
    )
    labels = (np.arange(len(vectors)) > 15) * (np.arange(len(vectors)) % 2)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        groups_df = embedding_groups(
            create_embeddings_df(spark, vectors, labels),
            within="label",
            recall=0.9999,
            block_rows=40,
            crowd=8,
        )
    assert collect_sorted_rows(groups_df) == brute_force_dedup(vectors, labels)
    assert tiling_spy.call_count > 1 and all(
        call.args[0].count() < 20_000 for call in tiling_spy.call_args_list
    )


def test_bundling_reduces_replication_and_preserves_groups_with_null_and_duplicate_keys(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    centres = l2_normalize(rng.normal(size=(300, 64)))
    vectors = np.vstack(
        [
            centres,
            generate_neighbours(rng, centres, 0.9301),
            generate_neighbours(rng, centres, 0.99),
        ]
    ).tolist()
    rows = [(key, vector, 0) for key, vector in enumerate(vectors)]
    edge_case_rows = [
        rows[0],
        (1, vectors[2], 0),
        (None, vectors[3], 0),
        (900, vectors[4], None),
        (901, None, 0),
        (902, [], 0),
    ]

    def get_groups_and_replica_count() -> tuple[list[tuple], int]:
        with mock.patch.object(
            spherical_caps, "into_tiles", wraps=spherical_caps.into_tiles
        ) as tiling_spy:
            groups = collect_sorted_rows(
                embedding_groups(
                    create_local_df(spark, rows + edge_case_rows, SCHEMA),
                    within="label",
                )
            )
        return groups, sum(call.args[0].count() for call in tiling_spy.call_args_list)

    bundled_groups, bundled_replicas = get_groups_and_replica_count()
    monkeypatch.setattr(spherical_caps, "BUNDLE_PASSES", 1)
    unbundled_groups, unbundled_replicas = get_groups_and_replica_count()
    assert (
        bundled_groups == unbundled_groups and 3 * bundled_replicas < unbundled_replicas
    )


def test_large_near_duplicate_group_avoids_pairwise_comparison(spark):
    rng = np.random.default_rng(4)
    near_duplicates = generate_neighbours(
        rng, l2_normalize(rng.normal(size=(1, 64))).repeat(20_000, axis=0), 0.9995
    )
    with mock.patch.object(
        spherical_caps, "_compare_balls", wraps=spherical_caps._compare_balls
    ) as compare_spy:
        groups_df = embedding_groups(
            create_embeddings_df(spark, near_duplicates, np.zeros(20_000, int))
        )
    assert (
        set(collect_sorted_rows(groups_df, "n_links", "component_id")) == {(19_999, 0)}
        and compare_spy.call_args.args[0].count() < 200
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    unmatched_rows = (
        [(vector, 1) for vector in invalid_vectors * 2]
        + [([1.0, 2.0], None)] * 2
        + [([1.0, 2.0, 0.0], 1)]
    )
    matching_rows = [([1.0, 2.0], 1), ([1e300, 2e300], 1), ([1e-300, 2e-300], 1)]
    rows = [
        (vec_id, *row, "mine")
        for vec_id, row in enumerate(unmatched_rows + matching_rows)
    ]
    embeddings_df = create_local_df(
        spark,
        [*rows, rows[-1], (None, [1.0, 2.0], 1, "mine")],
        f"{SCHEMA}, node string",
    )
    assert collect_sorted_rows(embedding_groups(embeddings_df, within="label")) == [
        (None, 0, None, True),
        *[(vec_id, 0, vec_id, True) for vec_id in range(15)],
        *[(vec_id, 3, 15, vec_id == 15) for vec_id in (15, 16, 17, 17)],
    ]
    assert embedding_groups(embeddings_df.limit(0), within="label").isEmpty()
