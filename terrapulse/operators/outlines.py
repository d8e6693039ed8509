"""Shared areas and thinning of outlines, on plain numbers.

These functions look at one strip of two outlines, or at one ring. Spark cuts
outlines into strips, brings those that meet together and adds up the results
(see ``plans.outlines``).
"""

from __future__ import annotations

import numpy as np


def shared_area(first: np.ndarray, second: np.ndarray, low: float, high: float) -> float:
    """The area inside both of two polygons from longitude ``low`` to ``high``.

    A polygon is given by the edges of all its rings, as rows of x1, y1, x2, y2
    in any order and direction; edges outside the strip may be left out. A
    point is inside if a line down from it meets an odd number of edges, so
    holes and rings that cross themselves need no special care.

    Between two neighbouring longitudes at which an edge ends or two edges
    cross, the length of the shared cross-section changes evenly. Its middle
    times the distance is therefore the exact area.
    """
    if not len(first) or not len(second):
        return 0.0
    edges = np.concatenate([first, second])
    edges = np.where((edges[:, 0] > edges[:, 2])[:, None], edges[:, [2, 3, 0, 1]], edges)
    x1, y1, x2, y2 = edges.T
    slope = (y2 - y1) / (x2 - x1)
    i, j = np.nonzero(np.triu(np.maximum(x1[:, None], x1) < np.minimum(x2[:, None], x2), 1) & (slope[:, None] != slope))
    # Measured from where both have begun, so that steep edges lose no digits.
    start = np.maximum(x1[i], x1[j])
    apart = (y1[i] + slope[i] * (start - x1[i])) - (y1[j] + slope[j] * (start - x1[j]))
    crossing = start + apart / (slope[j] - slope[i])
    crossing = crossing[(crossing > start) & (crossing < np.minimum(x2[i], x2[j]))]
    at = np.unique(np.concatenate([[low, high], x1, x2, crossing]))
    at = at[(at >= low) & (at <= high)]
    middle = (at[1:] + at[:-1]) / 2
    reached = (x1 <= middle[:, None]) & (middle[:, None] < x2)
    y = np.where(reached, y1 + slope * (middle[:, None] - x1), np.maximum(y1, y2).max() + 1)
    order = np.argsort(y, axis=1)
    of_second = np.take_along_axis(np.broadcast_to(np.arange(len(edges)) >= len(first), y.shape), order, axis=1)
    inside = (np.cumsum(~of_second, axis=1) % 2 == 1) & (np.cumsum(of_second, axis=1) % 2 == 1)
    # Edges that the line misses come last, in pairs or not: nothing above counts.
    inside &= np.arange(len(edges)) < reached.sum(axis=1)[:, None] - 1
    lengths = np.diff(np.take_along_axis(y, order, axis=1), axis=1)
    return float(((at[1:] - at[:-1]) * (lengths * inside[:, :-1]).sum(axis=1)).sum())


def _distances(points: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From each point to the segment between two others; the same to the last
    digit whichever end comes first."""
    if tuple(b) < tuple(a):
        a, b = b, a
    (dx, dy), x, y = b - a, points[:, 0] - a[0], points[:, 1] - a[1]
    length = dx * dx + dy * dy
    along = np.clip((x * dx + y * dy) / length, 0, 1) if length else 0.0
    return np.hypot(x - along * dx, y - along * dy)


def _farthest(points: np.ndarray, distances: np.ndarray) -> int:
    """Ties take the smallest point, first by longitude, then by latitude."""
    return int(np.lexsort((points[:, 1], points[:, 0], -distances))[0])


def vertex_weights(ring: np.ndarray, fixed: np.ndarray) -> np.ndarray:
    """For each vertex of a ring the tolerance from which on it is left out;
    infinite for ``fixed`` ones. The closing vertex isn't part of ``ring``.

    Between two fixed vertices, the vertex farthest from the segment joining
    them stays for every tolerance below its distance; both parts are then
    treated alike, and no vertex outlasts one that its part depends on. A ring
    without fixed vertices fixes its smallest and the one farthest from that.
    The same line between the same fixed vertices gets the same weights in
    every ring and in both directions.
    """
    n = len(ring)
    weights = np.where(fixed, np.inf, 0.0)
    if not fixed.any():
        smallest = _farthest(ring, np.zeros(n))
        weights[[smallest, _farthest(ring, _distances(ring, ring[smallest], ring[smallest]))]] = np.inf
    ends = np.flatnonzero(np.isinf(weights)).tolist()
    parts = [(a, b, np.inf) for a, b in zip(ends, [*ends[1:], ends[0] + n])]
    while parts:
        a, b, most = parts.pop()
        if b - a > 1:
            inner = np.arange(a + 1, b) % n
            distances = _distances(ring[inner], ring[a % n], ring[b % n])
            i = _farthest(ring[inner], distances)
            most = weights[inner[i]] = min(most, distances[i])
            parts += [(a, a + 1 + i, most), (a + 1 + i, b, most)]
    return weights
