"""Spherical-cap filters from a random product code (Becker et al., 2016).

A filter is a direction, and a vector passes it if their inner product exceeds the cap threshold. Similar vectors pass
the same filters far more often than dissimilar ones. Each direction combines one codeword per subspace, so a few
hundred inner products are enough to enumerate the filters that a vector passes out of billions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

_MAX_CODEWORDS = 256
_MIN_PART_WIDTH = 16
_TRIAL_PAIRS = 2000
_EXPANSION_BATCH_SIZE = 8192


@dataclass(frozen=True)
class ProductCode:
    """``codewords[subspace, index]`` is a vector in the data space. A filter sums one codeword from each subspace."""

    codewords: np.ndarray
    cap: float = 1.0

    def _scores(self, unit_vectors: np.ndarray) -> np.ndarray:
        return unit_vectors @ self.codewords[:, :, : unit_vectors.shape[1]].transpose(
            0, 2, 1
        )

    def best(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the ID of the nearest filter for each row."""
        num_subspaces, num_codewords, _ = self.codewords.shape
        return np.ravel_multi_index(
            self._scores(unit_vectors).argmax(axis=2), [num_codewords] * num_subspaces
        )

    def decode(
        self, unit_vectors: np.ndarray, radii: np.ndarray | float = 0.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and filter IDs whose inner product is at least the cap, in ascending order.

        A row's nearest filter is always included. Filters are built one subspace at a time, and a candidate is pruned
        when even the best remaining codewords can't reach the cap. For a row that represents all vectors within an
        angular radius, the cap is lowered by twice the spread of their inner products.
        """
        scores = self._scores(unit_vectors)
        max_scores = scores.max(axis=2)
        slack = np.maximum(
            max_scores.sum(axis=0)
            - self.cap
            + 2 * radii / math.sqrt(self.codewords.shape[2]),
            0,
        )
        row_idx, filter_ids = np.arange(len(unit_vectors)), np.zeros(
            len(unit_vectors), dtype=np.int64
        )
        for score_gaps in max_scores[:, :, None] - scores:
            batches = [
                slice(start, start + _EXPANSION_BATCH_SIZE)
                for start in range(0, len(row_idx), _EXPANSION_BATCH_SIZE)
            ]
            candidates = [
                np.argwhere(score_gaps[row_idx[batch]] <= slack[batch, None])
                + (batch.start, 0)
                for batch in batches
            ]
            parent_idx, codeword_idx = np.concatenate(candidates).T
            row_idx, filter_ids = (
                row_idx[parent_idx],
                filter_ids[parent_idx] * scores.shape[2] + codeword_idx,
            )
            slack = slack[parent_idx] - score_gaps[row_idx, codeword_idx]
        return row_idx, filter_ids


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def design_code(
    dimensions: int, num_filters: int, threshold: float, recall: float, seed: int = 0
) -> ProductCode:
    """Build a code of about ``num_filters`` filters, with the highest cap that achieves ``recall`` at ``threshold``.

    The code is randomly rotated, so trial pairs in random directions are representative of any data. Pairs with a
    cosine similarity above ``threshold`` have higher recall.
    """
    rng = np.random.default_rng(seed)
    num_subspaces = max(2, math.ceil(math.log(num_filters, _MAX_CODEWORDS)))
    num_codewords = math.ceil(num_filters ** (1 / num_subspaces))
    width = max(_MIN_PART_WIDTH, math.ceil(dimensions / num_subspaces))
    rotation = np.linalg.qr(
        rng.normal(size=(num_subspaces * width, num_subspaces * width))
    )[0].reshape(num_subspaces, width, -1)
    code = ProductCode(
        l2_normalize(rng.normal(size=(num_subspaces, num_codewords, width)))
        @ rotation
        / math.sqrt(num_subspaces)
    )

    anchors, orthogonal = l2_normalize(
        rng.normal(size=(2, _TRIAL_PAIRS, num_subspaces * width))
    )
    orthogonal = l2_normalize(
        orthogonal - anchors * np.sum(anchors * orthogonal, axis=1, keepdims=True)
    )
    neighbors = threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
    code = replace(
        code,
        cap=float(
            np.median(
                (anchors @ code.codewords.transpose(0, 2, 1)).max(axis=2).sum(axis=0)
            )
        ),
    )
    while True:
        match_keys = [
            row_idx * num_codewords**num_subspaces + filter_ids
            for row_idx, filter_ids in map(code.decode, (anchors, neighbors))
        ]
        if (
            len(
                np.unique(
                    np.intersect1d(*match_keys, assume_unique=True)
                    // num_codewords**num_subspaces
                )
            )
            >= recall * _TRIAL_PAIRS
        ):
            return code
        code = replace(code, cap=code.cap - 0.05 / math.sqrt(num_subspaces * width))
