"""Binary labelling of a page's blocks using a minimum s-t cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def find_source_partition(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut, breaking ties by the smallest source side.

    A positive terminal capacity is an edge from the source to that node; a negative one is an edge to the sink.
    ``edges`` are undirected ``(node, node, capacity)`` tuples. Flow is pushed along shortest augmenting paths, from one
    supply node at a time. If a breadth-first search cannot reach the sink, the nodes it visited are on the source side
    and later searches skip them.
    """
    supply = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    on_source_side = [False] * len(supply)

    def find_augmenting_path(start: int) -> list[tuple[int, int]]:
        predecessors = {start: start}
        queue = deque([start])
        while queue:
            node = queue.popleft()
            if supply[node] < 0:
                path = []
                while node != start:
                    path.append((predecessors[node], node))
                    node = predecessors[node]
                return path
            for neighbour, capacity in residual[node].items():
                if (
                    capacity
                    and neighbour not in predecessors
                    and not on_source_side[neighbour]
                ):
                    predecessors[neighbour] = node
                    queue.append(neighbour)
        for node in predecessors:
            on_source_side[node] = True
        return []

    for start in range(len(supply)):
        while (
            supply[start] > 0
            and not on_source_side[start]
            and (path := find_augmenting_path(start))
        ):
            end = path[0][1]
            flow = min(supply[start], -supply[end], *(residual[u][v] for u, v in path))
            supply[start] -= flow
            supply[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return on_source_side
