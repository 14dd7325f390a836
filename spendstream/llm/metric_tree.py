"""An M-tree (Ciaccia, Patella and Zezula, 1997) for exact inner-product search.

Pages hold points, or other pages, around a routing point, with the covering
radius and each entry's distance to the routing point. A search takes the page
with the nearest possible point first and leaves out pages that can't improve the
result; stored distances rule entries out before theirs are computed. Inner
products become distances by one more coordinate, which gives all points the
same length, so the nearest points have the highest products.

Many queries search at once: a page is opened for all queries that it can still
improve, and their products with its points are one matrix product.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

PAGE_POINTS = 512
PAGE_CHILDREN = 16
# Distances are rounded, products are not: nothing this close to the limit is ruled out.
ROUNDING = 1e-6


@dataclass
class Page:
    """``to_centre`` has each entry's distance to the page's routing point; a leaf has ``rows``, others ``children``."""

    to_centre: np.ndarray
    rows: np.ndarray | None = None
    children: list[Page] | None = None
    centres: np.ndarray | None = None
    radii: np.ndarray | None = None


class MetricTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        """``vectors`` holds whole numbers as floats, small enough that products are exact."""
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.longest = squares.max(initial=0.0)
        self.points = np.column_stack([self.vectors, np.sqrt(self.longest - squares)])
        self.root = self._build(np.arange(len(ids)), self.points[0]) if len(ids) else None

    def _build(self, rows: np.ndarray, centre: np.ndarray) -> Page:
        if len(rows) <= PAGE_POINTS:
            return Page(np.linalg.norm(self.points[rows] - centre, axis=1), rows=rows)
        centres = self.points[rows[np.linspace(0, len(rows) - 1, PAGE_CHILDREN).astype(int)]]
        near = np.argmin(np.einsum("ij,ij->i", centres, centres) - 2 * self.points[rows] @ centres.T, axis=1)
        if np.bincount(near).max() == len(rows):  # the same point over and over: any split will do
            near = np.arange(len(rows)) * PAGE_CHILDREN // len(rows)
        used = np.unique(near)
        groups = [rows[near == k] for k in used]
        radii = np.array([np.linalg.norm(self.points[g] - centres[k], axis=1).max() for k, g in zip(used, groups)])
        children = [self._build(g, centres[k]) for k, g in zip(used, groups)]
        return Page(np.linalg.norm(centres[used] - centre, axis=1), children=children, centres=centres[used], radii=radii)

    def search(self, queries: np.ndarray, k: int, leave_out: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` highest products of each row of ``queries``, ties to the smaller id.

        Query ``i`` never finds the id ``leave_out[i]``. Returns three arrays: row of
        ``queries``, id and product.
        """
        who, rows, best = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
        if self.root is None or not len(queries):
            return who, self.ids[:0], best
        points = np.column_stack([queries, np.zeros(len(queries))])
        reach = np.einsum("ij,ij->i", queries, queries) + self.longest
        limit, lowest = np.full(len(queries), np.inf), np.full(len(queries), -np.inf)
        nearest = np.zeros(len(queries))
        queue = [(0.0, 0, self.root, np.arange(len(queries)), np.linalg.norm(points - self.points[0], axis=1), nearest)]
        pushed = 1
        while queue:
            _, _, page, asking, to_centre, nearest = heapq.heappop(queue)
            hopeful = nearest <= limit[asking]
            asking, to_centre = asking[hopeful], to_centre[hopeful]
            if not len(asking):
                continue
            apart = np.abs(page.to_centre - to_centre[:, None])
            if page.rows is None:
                possible = apart - page.radii <= limit[asking, None]
                for i in np.flatnonzero(possible.any(axis=0)):
                    some = asking[possible[:, i]]
                    distance = np.linalg.norm(points[some] - page.centres[i], axis=1)
                    nearest = np.maximum(0.0, distance - page.radii[i] - ROUNDING)
                    keep = nearest <= limit[some]
                    if keep.any():
                        heapq.heappush(queue, (nearest[keep].min(), pushed, page.children[i], some[keep], distance[keep], nearest[keep]))
                        pushed += 1
                continue
            found = page.rows[(apart <= limit[asking, None]).any(axis=0)]
            products = queries[asking] @ self.vectors[found].T
            query, place = np.nonzero((products >= lowest[asking, None]) & (self.ids[found] != leave_out[asking, None]))
            who, rows = np.concatenate([who, asking[query]]), np.concatenate([rows, found[place]])
            best = np.concatenate([best, products[query, place]])
            # Rows are in the order of their ids.
            order = np.lexsort((rows, -best, who))
            rank = np.arange(len(order)) - np.searchsorted(who[order], who[order])
            order, rank = order[rank < k], rank[rank < k]
            who, rows, best = who[order], rows[order], best[order]
            full = who[rank == k - 1]
            lowest[full] = best[rank == k - 1]
            limit[full] = np.sqrt(np.maximum(0.0, reach[full] - 2 * lowest[full])) + ROUNDING
        return who, self.ids[rows], best
