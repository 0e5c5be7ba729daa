"""Reference implementations of standard graph algorithms."""

from collections import defaultdict
from collections.abc import Iterable


def find_connected_components(edges: Iterable[tuple]) -> list[set]:
    """Return the connected components of an undirected graph as sets of nodes."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components, unvisited = [], set(neighbours)
    while unvisited:
        frontier, component = {unvisited.pop()}, set()
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        components.append(component)
    return components
