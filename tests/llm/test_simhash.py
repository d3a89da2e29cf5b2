from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    connected_components,
    documents,
    ascii_lower,
    generate_prose,
    split_words,
)
from tests.support import collect_sorted_rows, settings
from tillhouse.llm.simhash import (
    band_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
    find_near_pairs,
)
from tillhouse.operators.frames import create_local_df


def reference_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate distinct fingerprints, many within a small Hamming distance of an earlier one."""
    rng = random.Random(1)
    fingerprints = {0: None, 2**64 - 1: None}
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints[
            rng.choice([*fingerprints, rng.getrandbits(64)][-40:]) ^ flip_mask
        ] = None
    return list(fingerprints)


def find_pairs_within_radius(
    fingerprints: list[int], radius: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (i, j)
        for (i, left), (j, right) in pairs
        if (left ^ right).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9, 31])
def test_bit_sliced_comparison_matches_popcount(radius):
    fingerprints = generate_clustered_fingerprints(300) + [0]
    starts = np.arange(1, len(fingerprints) + 1)
    ends = np.minimum(starts + 150, len(fingerprints))
    actual = [
        pair
        for batch in find_near_pairs(
            np.array(fingerprints, np.uint64), starts, ends, radius
        )
        for pair in zip(*batch)
    ]
    assert sorted(actual) == [
        (i, j)
        for i, j in find_pairs_within_radius(fingerprints, radius)
        if j <= i + 150
    ]


@pytest.mark.parametrize(
    ("fingerprints", "masks"), [(10, 4), (10**10, 10), (10**12, 20)]
)
def test_any_three_bit_flips_leave_a_band_unchanged(fingerprints, masks):
    actual_masks = band_masks(fingerprints, 3, 4096)
    assert len(actual_masks) == masks
    for flipped in combinations([1 << bit for bit in range(64)], 3):
        assert any(not mask & sum(flipped) for mask in actual_masks)


def test_tiling_oversized_buckets_preserves_connected_components(spark):
    fingerprints = generate_clustered_fingerprints(700)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        edges = collect_sorted_rows(
            build_fingerprint_edges(
                create_local_df(
                    spark, enumerate(signed), "node long, fingerprint long"
                ),
                3,
                4,
            )
        )
    assert connected_components(range(700), edges) == connected_components(
        range(700), find_pairs_within_radius(fingerprints, 3)
    )


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(2)
    originals = [generate_prose(rng, num_words) for num_words in (300, 600, 900, 5000)]
    texts = [
        *EDGE_CASE_TEXTS,
        *originals,
        originals[0].upper(),
        *[f"{text} {suffix}" for text in originals for suffix in "abc"],
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    components = connected_components(
        range(len(texts)), find_pairs_within_radius(fingerprints, 3)
    )
    actual = collect_sorted_rows(near_duplicate_groups(documents(spark, texts)))
    assert [(value % 2**64, group) for _, value, group in actual] == list(
        zip(fingerprints, components.values())
    )
    assert len(set(components.values())) < len(set(fingerprints))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    input_rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "A b C"),
        (3, None),
        (4, ""),
        (None, "a b c"),
        (5, "other words"),
    ]
    docs_df = create_local_df(spark, input_rows, "doc_id long, text string").withColumn(
        "key", lit("mine")
    )
    expected = [(None, "a b c"), (1, "a b c"), (3, None), (5, "other words")]
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == [
        (*row, "mine") for row in expected
    ]
    assert drop_near_duplicates(docs_df.limit(0)).isEmpty()
