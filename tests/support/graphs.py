"""Breadth-first search on small undirected graphs."""

from collections import defaultdict
from collections.abc import Iterable


def compute_hop_distances(
    start: int, edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node].difference(distances):
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def components(nodes: Iterable[int], edges: list[tuple[int, int]]) -> list[set[int]]:
    unvisited = {*nodes, *(node for edge in edges for node in edge)}
    connected_components = []
    while unvisited:
        connected_components.append(set(compute_hop_distances(min(unvisited), edges)))
        unvisited -= connected_components[-1]
    return connected_components
