"""Brute-force reference for clustering similar rows by pairwise comparison."""

from collections.abc import Callable, Sequence


def find_connected_components(
    ids: Sequence[int], has_edge: Callable[[int, int], bool]
) -> list[tuple[int, int, int, bool]]:
    """Return each row's id, degree, component label (the minimum id), and whether its id equals that label."""
    nodes = range(len(ids))
    neighbors = [
        [other for other in nodes if other != node and has_edge(node, other)]
        for node in nodes
    ]
    labels, prev_labels = list(ids), None
    while labels != prev_labels:
        labels, prev_labels = [
            min(labels[other] for other in (node, *neighbors[node])) for node in nodes
        ], labels
    return [
        (ids[node], len(neighbors[node]), labels[node], ids[node] == labels[node])
        for node in nodes
    ]
