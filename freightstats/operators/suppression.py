"""Which cells of a table with totals to withhold, so that no withheld value can be worked out.

Cells, totals included, are the edges of a graph: each joins its row to its
column, and a total joins its row or column to one more node that stands for
"all". What a reader knows is one equation per node (its cells add up to its
total), so a withheld value can be derived exactly if its edge lies on no cycle
of withheld edges. Choosing further cells means closing such cycles.
"""

from __future__ import annotations

import heapq
from collections.abc import Hashable, Iterable

Cell = tuple[Hashable, Hashable]


def _neighbours(cells: Iterable[Cell]) -> dict[tuple, list[tuple]]:
    out: dict[tuple, list[tuple]] = {}
    for row, column in cells:
        out.setdefault(("row", row), []).append(("column", column))
        out.setdefault(("column", column), []).append(("row", row))
    return out


def _cell(a: tuple, b: tuple) -> Cell:
    return (a[1], b[1]) if a[0] == "row" else (b[1], a[1])


def derivable(withheld: Iterable[Cell]) -> list[Cell]:
    """The withheld cells whose values follow from all others: edges on no cycle."""
    near, order, low, found = _neighbours(withheld), {}, {}, []
    for start in near:
        if start in order:
            continue
        order[start] = low[start] = len(order)
        path = [(start, None, iter(near[start]))]
        while path:
            node, came_from, rest = path[-1]
            for other in rest:
                if other == came_from:
                    continue
                if other not in order:
                    order[other] = low[other] = len(order)
                    path.append((other, node, iter(near[other])))
                    break
                low[node] = min(low[node], order[other])
            else:
                path.pop()
                if came_from is not None:
                    low[came_from] = min(low[came_from], low[node])
                    if low[node] > order[came_from]:
                        found.append(_cell(came_from, node))
    return found


def _cheapest_way_round(cell: Cell, near: dict, withheld: set[Cell], costs: dict[Cell, float]) -> list[Cell]:
    """The cells that close a cycle through ``cell`` at the least cost; those withheld already are free."""
    start, end = ("row", cell[0]), ("column", cell[1])
    best, before, queue = {start: (0.0, 0)}, {}, [(0.0, 0, str(start), start)]
    while queue:
        cost, steps, _, node = heapq.heappop(queue)
        if node == end:
            break
        if (cost, steps) > best[node]:
            continue
        for other in near[node]:
            step = _cell(node, other)
            if step == cell:
                continue
            reached = (cost + (0.0 if step in withheld else costs[step]), steps + 1)
            if other not in best or reached < best[other]:
                best[other], before[other] = reached, node
                heapq.heappush(queue, (*reached, str(other), other))
    way, node = [], end
    while node != start:
        way.append(_cell(before[node], node))
        node = before[node]
    return way


def complementary_cells(costs: dict[Cell, float], sensitive: set[Cell]) -> set[Cell]:
    """Cells to withhold beside the ``sensitive`` ones.

    ``costs`` has every cell of the table, all totals included, and how much its
    value would be missed. Afterwards no withheld value can be derived, and each
    cell returned is needed for that.
    """
    near, withheld = _neighbours(sorted(costs, key=str)), set(sensitive)
    open_cells = derivable(sorted(withheld, key=str))
    while open_cells:
        for cell in open_cells:
            withheld.update(_cheapest_way_round(cell, near, withheld, costs))
        open_cells = derivable(sorted(withheld, key=str))
    # Later cycles can make earlier cells unnecessary. A cell that is needed now stays needed.
    for cell in sorted(withheld - sensitive, key=lambda c: (-costs[c], str(c))):
        if not derivable(withheld - {cell}):
            withheld.remove(cell)
    return withheld - sensitive
