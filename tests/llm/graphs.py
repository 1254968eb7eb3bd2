"""Reference implementation of connected components using depth-first search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence


def reference_connected_components(edges: Iterable[Sequence[int]]) -> dict[int, int]:
    neighbours, labels = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbours[node]
    return labels
