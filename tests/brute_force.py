"""Pure-Python reference implementations of the graph metrics, written for clarity."""

from __future__ import annotations

import hashlib
import itertools
from collections import ChainMap, Counter, deque
from collections.abc import Iterable

AdjacencyMap = dict[int, set[int]]


def successors(edges: Iterable[tuple]) -> AdjacencyMap:
    """Map each vertex to its out-neighbors, ignoring self-loops and edges with a null endpoint."""
    graph: AdjacencyMap = {}
    for src, dst in edges:
        if src is not None and dst is not None:
            graph.setdefault(src, set()).update({dst} - {src})
            graph.setdefault(dst, set())
    return graph


def predecessors(edges: Iterable[tuple]) -> AdjacencyMap:
    return successors((dst, src) for src, dst in edges)


def neighbors(edges: list[tuple]) -> AdjacencyMap:
    return successors(edges + [(dst, src) for src, dst in edges])


def is_sampled(vertex: int, denom: int, seed: int = 42) -> bool:
    return (
        int(hashlib.md5(f"{seed}:{vertex}".encode()).hexdigest()[:15], 16) % denom == 0
    )


def distances(
    graph: AdjacencyMap, source: int, max_depth: int | None = 20
) -> dict[int, int]:
    hops, queue = {source: 0}, deque([source])
    while queue:
        vertex = queue.popleft()
        if hops[vertex] != max_depth:
            for neighbor in graph.get(vertex, ()):
                if neighbor not in hops:
                    hops[neighbor] = hops[vertex] + 1
                    queue.append(neighbor)
    return hops


def hop_distance(
    graph: AdjacencyMap, src: int | None, dst: int | None, max_depth: int = 20
):
    """Return the distance from `src` to `dst`, or None if unreachable within `max_depth`."""
    visited = frontier = {src} - {None}
    for hops in range(max_depth + 1):
        if dst in frontier:
            return hops
        frontier = (
            set().union(*(graph.get(vertex, ()) for vertex in frontier)) - visited
        )
        visited = visited | frontier
    return None


def visits(
    graph: AdjacencyMap, sources: Iterable[int], max_depth: int | None = 20
) -> list[tuple]:
    return [
        (s, v, d) for s in sources for v, d in distances(graph, s, max_depth).items()
    ]


def histogram(
    graph: AdjacencyMap, sources: Iterable[int], max_depth: int = 20
) -> list[tuple]:
    return sorted(Counter(d for _, _, d in visits(graph, sources, max_depth)).items())


def shortest_paths(
    graph: AdjacencyMap, source: int, max_depth: int = 20
) -> dict[int, list[list]]:
    """Return all shortest paths from `source`, keyed by target."""
    hops = distances(graph, source, max_depth)
    paths = {vertex: [] for vertex in hops} | {source: [[source]]}
    for vertex in hops:
        for neighbor in graph.get(vertex, ()):
            if hops.get(neighbor) == hops[vertex] + 1:
                paths[neighbor] += [path + [neighbor] for path in paths[vertex]]
    return paths


def betweenness(
    graph: AdjacencyMap, sources: Iterable[int], max_depth: int = 20
) -> dict[int, float]:
    scores = dict.fromkeys(graph, 0.0)
    for source in sources:
        for paths in shortest_paths(graph, source, max_depth).values():
            for vertex in itertools.chain.from_iterable(path[1:-1] for path in paths):
                scores[vertex] += 1 / len(paths)
    return scores


def reachable_vertices(graph: AdjacencyMap, source: int) -> set[int]:
    return set(distances(graph, source, None))


def components(forward: AdjacencyMap, backward: AdjacencyMap) -> list[set[int]]:
    """Return the strongly connected components, ordered by size descending, then by minimum id."""
    sccs, assigned = [], set()
    for vertex in forward:
        if vertex not in assigned:
            sccs.append(
                reachable_vertices(forward, vertex)
                & reachable_vertices(backward, vertex)
            )
            assigned |= sccs[-1]
    return sorted(sccs, key=lambda scc: (-len(scc), min(scc)))


def core_numbers(graph: AdjacencyMap) -> dict[int, int]:
    remaining, cores, k = set(graph), {}, 0
    while remaining:
        peeled = {vertex for vertex in remaining if len(graph[vertex] & remaining) <= k}
        cores |= dict.fromkeys(peeled, k)
        remaining -= peeled
        k += not peeled
    return cores


def count_triangles(graph: AdjacencyMap, vertex: int) -> int:
    return sum(len(graph[vertex] & graph[neighbor]) for neighbor in graph[vertex]) // 2


def clustering(graph: AdjacencyMap, vertex: int) -> float:
    degree = len(graph[vertex])
    return (
        2 * count_triangles(graph, vertex) / (degree * (degree - 1))
        if degree > 1
        else 0.0
    )


def ball_sizes(graph: AdjacencyMap, radius: int) -> dict[int, list[int]]:
    """Return each vertex's reachable vertex count at every hop limit from 0 to `radius`."""
    bitsets = {vertex: 1 << position for position, vertex in enumerate(graph)}
    sizes = {vertex: [1] for vertex in graph}
    for _ in range(radius):
        previous = dict(bitsets)
        for vertex, adjacent in graph.items():
            for neighbor in adjacent:
                bitsets[vertex] |= previous[neighbor]
            sizes[vertex].append(bitsets[vertex].bit_count())
    return sizes


def modularity(graph: AdjacencyMap, community: dict[int, int]) -> float:
    total_degree = sum(map(len, graph.values()))
    internal_degree = sum(community[v] == community[w] for v in graph for w in graph[v])
    volumes = Counter(community[v] for v in graph for _ in graph[v])
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def distance_without_edge(
    graph: AdjacencyMap, src: int, dst: int, max_span: int = 20
) -> int | None:
    """Return the distance between two adjacent vertices after removing the edge between them."""
    pruned_graph = ChainMap({src: graph[src] - {dst}, dst: graph[dst] - {src}}, graph)
    return hop_distance(pruned_graph, src, dst, max_span)


def component_merges(events: Iterable[tuple]) -> list[tuple]:
    adds = {
        (event_time, event_id, src, dst)
        for event_id, event_time, _, op, src, dst in events
        if op == "add"
    }
    component_by_vertex, merges = {}, []
    for event_time, event_id, src, dst in sorted(
        add for add in adds if None not in add
    ):
        src_component, dst_component = (
            component_by_vertex.setdefault(vertex, {vertex}) for vertex in (src, dst)
        )
        if src_component is not dst_component:
            merges.append(
                (event_id, event_time, src, dst, len(src_component), len(dst_component))
            )
            smaller, larger = sorted((src_component, dst_component), key=len)
            larger |= smaller
            component_by_vertex |= dict.fromkeys(smaller, larger)
    return merges


def forwarding_chain(
    graph: AdjacencyMap, topics: dict, src: int, dst: int, max_hops: int = 20
):
    """Simulate greedy routing from `src` to `dst` and return (outcome, hops, route)."""

    def sort_key(vertex: int) -> tuple:
        matches_topic = (
            topics.get(dst) is not None and topics.get(vertex) == topics[dst]
        )
        return vertex != dst, not matches_topic, -len(graph[vertex]), vertex

    route = [src]
    while route[-1] != dst and len(route) <= max_hops:
        if not (unvisited := graph.get(route[-1], set()) - set(route)):
            return "stuck", len(route) - 1, route
        route.append(min(unvisited, key=sort_key))
    return "delivered" if route[-1] == dst else "expired", len(route) - 1, route


def maximum_flow(graph: AdjacencyMap, source: int, target: int) -> int:
    residual = {vertex: Counter(adjacent) for vertex, adjacent in graph.items()}
    for flow in itertools.count():
        parents, queue = {source: source}, deque([source])
        while queue and target not in parents:
            vertex = queue.popleft()
            for neighbor, capacity in residual.get(vertex, {}).items():
                if capacity and neighbor not in parents:
                    parents[neighbor] = vertex
                    queue.append(neighbor)
        if (vertex := target) not in parents:
            return flow
        while vertex != source:
            residual[parents[vertex]][vertex] -= 1
            residual[vertex][parents[vertex]] += 1
            vertex = parents[vertex]
