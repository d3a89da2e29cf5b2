"""Near-duplicate text detection using SimHash (Charikar, 2002) with bit-sliced fingerprint comparison.

Fingerprints within a small Hamming distance agree in most bands, so bucketing by every combination of enough bands
finds all such pairs (Manku et al., 2007). Within a bucket, fingerprints are transposed into bit planes: word ``w`` of
plane ``b`` holds bit ``b`` of 64 fingerprints. One XOR then compares a query bit with all 64, and the 64 distances
accumulate in bit-sliced carry-save counters. A block is pruned as soon as all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    posexplode,
    when,
)

from tillhouse.llm.columns import coalesce_empty, pack_columns, unpack_columns
from tillhouse.llm.tiles import into_tiles, merge_roots, iter_complete_tiles
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_per_key
from tillhouse.session import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
RADIUS = 3
BLOCK_ROWS = 4096

_BUCKET_KEYS = ["mask_no", "masked"]
_ALL_BITS = np.uint64(2**BITS - 1)
_LANE_SUFFIX_MASKS = np.array(
    [2**BITS - 2**lane for lane in range(BITS + 1)], dtype=np.uint64
)
_PLANES_BETWEEN_CHECKS = 8
_QUERY_BATCH_SIZE = 512


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big", signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash as a long: the bits set in more than half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased, and duplicate shingles count each time. A text shorter than one shingle is treated
    as a single shingle. Null texts and texts with no words have fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(coalesce_empty(text).cast("binary"))


def _bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: lane ``l`` of word ``w`` in plane ``b`` is bit ``b`` of fingerprint ``64 * w + l``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % BITS))
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, BITS)
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        np.uint64
    )


def find_near_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row pairs ``(i, j)`` with ``starts[i] <= j < ends[i]`` and Hamming distance at most ``radius``."""
    planes = _bit_planes(fingerprints)
    counter_bits = radius.bit_length()
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    bias = 2**counter_bits - 1 - radius
    # Fingerprints in a bucket share whole bands, so interleave the planes to spread each group across the word.
    plane_groups = (
        np.arange(BITS, dtype=np.uint64).reshape(_PLANES_BETWEEN_CHECKS, -1).T
    )
    query_rows = np.flatnonzero(starts < ends)
    for offset in range(0, len(query_rows), _QUERY_BATCH_SIZE):
        batch_rows = query_rows[offset : offset + _QUERY_BATCH_SIZE]
        word_counts = (ends[batch_rows] - 1) // BITS - starts[batch_rows] // BITS + 1
        query = np.repeat(batch_rows, word_counts)
        word = (
            starts[query] // BITS
            + np.arange(len(query))
            - np.repeat(word_counts.cumsum() - word_counts, word_counts)
        )
        low, high = (
            np.clip(bound[query] - word * BITS, 0, BITS) for bound in (starts, ends)
        )
        exceeded = ~_LANE_SUFFIX_MASKS[low] | _LANE_SUFFIX_MASKS[high]
        counters = [
            np.full(len(query), _ALL_BITS if bias >> digit & 1 else 0, np.uint64)
            for digit in range(counter_bits)
        ]
        for bits in plane_groups:
            query_fingerprints = fingerprints[query]
            for bit in bits:
                carry = (
                    planes[bit][word]
                    ^ (query_fingerprints >> bit & np.uint64(1)) * _ALL_BITS
                )
                for digit, counter in enumerate(counters):
                    counters[digit], carry = counter ^ carry, counter & carry
                exceeded |= carry
            is_active = exceeded != _ALL_BITS
            query, word, exceeded, *counters = (
                column[is_active] for column in (query, word, exceeded, *counters)
            )
            if not len(query):
                break
        block, lane = np.nonzero(
            np.unpackbits((~exceeded).view(np.uint8), bitorder="little").reshape(
                -1, BITS
            )
        )
        yield query[block], word[block] * BITS + lane


def band_masks(num_fingerprints: int, radius: int, block_rows: int) -> list[int]:
    """Return bit masks, as longs, such that any two fingerprints within ``radius`` are equal under at least one.

    More bands give more masks but longer bucket keys. This uses the fewest bands that keep an average bucket within
    one block, with the key length capped at three quarters of the bits.
    """
    num_bands = radius + 1
    while (
        num_bands < min(4 * radius, BITS)
        and num_fingerprints >> (BITS * (num_bands - radius) // num_bands) > block_rows
    ):
        num_bands += 1
    masks = [
        2 ** (BITS * (band + 1) // num_bands) - 2 ** (BITS * band // num_bands)
        for band in range(num_bands)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(masks, num_bands - radius)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def build_fingerprint_edges(
    nodes: DataFrame, radius: int = RADIUS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Build ``node, root`` edges from ``node, fingerprint`` rows.

    The edges give the same connected components as linking every pair within ``radius``.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must be from 0 to {BITS - 1}")
    masked = [
        col("fingerprint").bitwiseAND(mask)
        for mask in band_masks(nodes.count(), radius, block_rows)
    ]
    bucketed = nodes.select(
        "node", "fingerprint", posexplode(array(*masked)).alias(*_BUCKET_KEYS)
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in iter_complete_tiles(batches, _BUCKET_KEYS):
            roots = row_index = np.arange(len(rows))
            _, left_end, right_start, tile_end = np.repeat(
                bounds, bounds[:, 3] - bounds[:, 0], axis=0
            ).T
            starts = np.maximum(right_start, row_index + 1)
            ends = np.where(row_index < left_end, tile_end, 0)
            for pairs in find_near_pairs(
                rows["fingerprint"].to_numpy().view(np.uint64), starts, ends, radius
            ):
                roots = merge_roots(roots, *pairs)
            edges = pa.table({"node": rows["node"], "root": rows["node"].take(roots)})
            yield from edges.filter(roots != row_index).to_batches()

    schema = nodes.select("node", col("node").alias("root")).schema.toNullable()
    return into_tiles(bucketed, _BUCKET_KEYS, "fingerprint", block_rows).mapInArrow(
        find_edges, schema
    )


def near_duplicate_groups(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest key in its connected component.

    Texts are connected if their fingerprints differ in at most ``radius`` bits, with no false negatives. Fingerprints
    are deduplicated before comparison. Null and empty texts share fingerprint 0. Duplicate rows get the same result,
    and groups with the same lowest key are merged. A row with a null key creates no edges and has a null
    ``component_id``. Empty input returns an empty DataFrame, and other columns are ignored.
    """
    fingerprints = materialize(
        docs.select(
            col(key).alias("doc_id"),
            fingerprint(text, shingle_words).alias("fingerprint"),
        )
    )
    nodes = materialize(
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        materialize(build_fingerprint_edges(nodes, radius, block_rows)), "node", "root"
    )
    with_components = lookup_join(
        fingerprints,
        lookup_join(nodes, components, "node", "left"),
        "fingerprint",
        "left",
    )
    component = when(col("doc_id").isNotNull(), coalesce("component", "node"))
    return with_components.select(
        "doc_id", "fingerprint", component.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Keep the row with the lowest key in each of the ``near_duplicate_groups``, preserving all columns.

    Ties on the key are broken by text in ascending order. All rows with a null key are kept.
    """
    groups = near_duplicate_groups(docs, text, key, shingle_words, radius).dropna()
    by_key = groups.groupBy(col("doc_id").alias("key"))
    key_stats = by_key.agg(
        bool_or(col("doc_id") == col("component_id")).alias("leads"),
        count("*").alias("rows"),
    )
    keys_to_dedup = materialize(key_stats.filter(~col("leads") | (col("rows") > 1)))

    packed = pack_columns(docs, key=col(key), text=col(text))
    deduplicated = lookup_join(packed, keys_to_dedup.select("key"), "key", "left_anti")
    tied_keys = keys_to_dedup.filter("leads").select("key")
    if not tied_keys.isEmpty():
        first_per_key = top_per_key(
            lookup_join(packed, tied_keys, "key", "left_semi"), ["key"], 1, ["text"]
        )
        deduplicated = deduplicated.unionByName(first_per_key.drop("rank"))
    return unpack_columns(deduplicated)
