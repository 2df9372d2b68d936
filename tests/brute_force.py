"""Brute-force reference implementations of the library's operators, on plain Python rows."""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np

from spanledger.functions.times import OPEN_END


def merge(history: list[tuple], events: list[tuple]) -> list[tuple]:
    """Return the history after merging one batch of seven-column events, given in arrival order."""
    deduplicated = {event[:2]: event for event in events if None not in event[:2]}
    starts = {row[:2] for row in history if row[1] is not None} | set(deduplicated)

    def find_next_time(event_keys, bike, time):
        return min(
            (t for b, t in event_keys if b == bike and t > time), default=OPEN_END
        )

    merged = []
    for (bike, time), (_, _, status, *station) in deduplicated.items():
        next_event = deduplicated.get(
            (bike, find_next_time(deduplicated, bike, time)), (None,) * 7
        )
        filled = [
            fallback if value is None else value
            for value, fallback in zip(station, next_event[3:])
        ]
        merged.append((bike, time, find_next_time(starts, bike, time), status, *filled))
    for bike, start, end, *attributes in history:
        if (bike, start) in deduplicated:
            continue
        has_duration = None not in (start, end) and start < end
        if has_duration and any(b == bike and t < end for b, t in deduplicated):
            end = find_next_time(starts, bike, start)
        merged.append((bike, start, end, *attributes))
    return merged


def split_objects(body: str) -> list[tuple[str, bool]]:
    """Return the text of each top-level JSON object and whether it is complete."""
    objects = []
    depth = 0
    position = 0
    start = 0
    in_string = False
    while position < len(body):
        character = body[position]
        if in_string:
            position += character == "\\"
            in_string = character != '"'
        elif character == "{":
            start = start if depth else position
            depth += 1
        elif depth and character == '"':
            in_string = True
        elif depth and character == "}":
            depth -= 1
            if not depth:
                objects.append((body[start : position + 1], True))
        position += 1
    return [*objects, (body[start:], False)] if depth else objects


def page_rank(trips: list[tuple[int, int]], damping: float = 0.85) -> dict[int, float]:
    """Solve for the stationary distribution using the dense transition matrix."""
    nodes = sorted({node for trip in trips for node in trip})
    node_index = {node: i for i, node in enumerate(nodes)}
    size = len(nodes)
    weights = np.zeros((size, size))
    for source, target in trips:
        weights[node_index[target], node_index[source]] += 1
    weights[:, weights.sum(axis=0) == 0] = 1
    system = np.eye(size) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(system, np.full(size, (1 - damping) / size)))
    )


def shortest_paths(
    edges: list[tuple[int, int, int]], origins: list[int]
) -> dict[int, tuple[int, int]]:
    """Return the minimum ``(cost, hops)`` to each reachable node, breaking cost ties by hops."""
    adjacency = defaultdict(list)
    for source, target, cost in edges:
        adjacency[source].append((target, cost))
    distances = {}
    queue = sorted((0, 0, node) for node in origins)
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = cost, hops
            for target, edge_cost in adjacency[node]:
                heapq.heappush(queue, (cost + edge_cost, hops + 1, target))
    return distances
