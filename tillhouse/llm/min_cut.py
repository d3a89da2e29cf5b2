"""Minimum-cost binary labeling of graph nodes using a minimum cut (Greig, Porteous and Seheult, 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def minimum_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the node set that maximizes total ``gains`` minus the weight of the cut ``edges``.

    A positive gain is capacity from the source and a negative gain is capacity to the sink. Flow is pushed from each
    node along shortest augmenting paths. When a search finds no path, every node it visited is permanently assigned to
    the source side and excluded from later searches. If several sets are optimal, the smallest is returned.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight
    source_side = [False] * len(gains)

    def find_augmenting_path(start: int) -> list[tuple[int, int]]:
        parents, queue = {start: start}, [start]
        for node in queue:
            if excess[node] < 0:
                path = []
                while node != start:
                    path.append((parents[node], node))
                    node = parents[node]
                return path
            for neighbor, capacity in residual[node].items():
                if capacity and neighbor not in parents and not source_side[neighbor]:
                    parents[neighbor] = node
                    queue.append(neighbor)
        for node in queue:
            source_side[node] = True
        return []

    # A node whose gain exceeds its total edge weight is on the source side regardless of its neighbors' labels.
    for node, neighbors in enumerate(residual):
        if excess[node] > sum(
            weight
            for neighbor, weight in neighbors.items()
            if not source_side[neighbor]
        ):
            source_side[node] = True
            for neighbor, weight in neighbors.items():
                excess[neighbor] += weight

    for start in range(len(gains)):
        while (
            excess[start] > 0
            and not source_side[start]
            and (path := find_augmenting_path(start))
        ):
            end = path[0][1]
            flow = min(excess[start], -excess[end], *[residual[u][v] for u, v in path])
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return source_side
