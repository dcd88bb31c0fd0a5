"""Grid cells met by a polygon, computed per polygon with numpy (inside Arrow batches).

Cell (i, j) spans [ox + i*w, ox + (i+1)*w] x [oy + j*h, oy + (j+1)*h], closed.
A cell meets a closed polygon when a cell corner lies in the polygon, a
polygon vertex lies in the cell, or a polygon edge crosses the cell; the
three tests together are exact.
"""

from __future__ import annotations

import numpy as np

EPS = 1e-12


def _ring_position(px: np.ndarray, py: np.ndarray, ring: np.ndarray) -> np.ndarray:
    """1 inside, 0 on an edge, -1 outside, for arrays of points against one closed ring."""
    ax, ay = ring[:-1, 0], ring[:-1, 1]
    bx, by = ring[1:, 0], ring[1:, 1]
    inside = np.zeros(px.shape, dtype=bool)
    on = np.zeros(px.shape, dtype=bool)
    for x1, y1, x2, y2 in zip(ax, ay, bx, by):
        cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        scale = max(abs(x2 - x1), abs(y2 - y1), 1e-300)
        on |= ((np.abs(cross) <= EPS * scale) & (px >= min(x1, x2) - EPS) & (px <= max(x1, x2) + EPS)
               & (py >= min(y1, y2) - EPS) & (py <= max(y1, y2) + EPS))
        if y1 != y2:
            straddle = (y1 > py) != (y2 > py)
            xcut = (x2 - x1) * (py - y1) / (y2 - y1) + x1
            inside ^= straddle & (px < xcut)
    return np.where(on, 0, np.where(inside, 1, -1))


def _covered(px: np.ndarray, py: np.ndarray, parts: list) -> np.ndarray:
    """Closed-polygon membership (edges count, holes excluded) for arrays of points."""
    out = np.zeros(px.shape, dtype=bool)
    for part in parts:
        shell = _ring_position(px, py, part[0])
        ok = shell >= 0
        for hole in part[1:]:
            ok &= _ring_position(px, py, hole) != 1
        out |= ok
    return out


def _closed(ring: np.ndarray) -> np.ndarray:
    return ring if len(ring) and np.array_equal(ring[0], ring[-1]) else np.vstack([ring, ring[:1]])


def cells_met(parts: list, i0: int, i1: int, j0: int, j1: int, ox: float, w: float, oy: float, h: float):
    """(i, j) of the cells in [i0, i1] x [j0, j1] that meet the polygon."""
    parts = [[_closed(np.asarray(r, dtype=float)) for r in part] for part in parts if len(part)]
    ni, nj = i1 - i0 + 1, j1 - j0 + 1
    if ni <= 0 or nj <= 0 or not parts:
        return []
    xs = ox + np.arange(i0, i1 + 2, dtype=float) * w
    ys = oy + np.arange(j0, j1 + 2, dtype=float) * h
    hit = np.zeros((ni, nj), dtype=bool)
    cx, cy = np.meshgrid(xs, ys, indexing="ij")
    corner = _covered(cx, cy, parts)
    hit |= corner[:-1, :-1] | corner[1:, :-1] | corner[:-1, 1:] | corner[1:, 1:]
    for part in parts:
        for ring in part:
            for vx, vy in ring[:-1]:
                ix = np.nonzero((xs[:-1] <= vx) & (vx <= xs[1:]))[0]
                iy = np.nonzero((ys[:-1] <= vy) & (vy <= ys[1:]))[0]
                if len(ix) and len(iy):
                    hit[np.ix_(ix, iy)] = True
            for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
                ix = np.nonzero((xs[:-1] <= max(x1, x2)) & (xs[1:] >= min(x1, x2)))[0]
                iy = np.nonzero((ys[:-1] <= max(y1, y2)) & (ys[1:] >= min(y1, y2)))[0]
                if not len(ix) or not len(iy):
                    continue
                lo_x, lo_y = np.meshgrid(xs[ix], ys[iy], indexing="ij")
                hi_x, hi_y = np.meshgrid(xs[ix + 1], ys[iy + 1], indexing="ij")
                hit[np.ix_(ix, iy)] |= _segment_meets_boxes(x1, y1, x2, y2, lo_x, lo_y, hi_x, hi_y)
    ii, jj = np.nonzero(hit)
    return [(int(a) + i0, int(b) + j0) for a, b in zip(ii, jj)]


def _segment_meets_boxes(x1, y1, x2, y2, bx0, by0, bx1, by1) -> np.ndarray:
    """Closed segment against arrays of closed boxes (slab clipping)."""
    lo = np.zeros(bx0.shape)
    hi = np.ones(bx0.shape)
    ok = np.ones(bx0.shape, dtype=bool)
    for p, d, a, b in ((x1, x2 - x1, bx0, bx1), (y1, y2 - y1, by0, by1)):
        if d == 0:
            ok &= (p >= a) & (p <= b)
        else:
            t1, t2 = (a - p) / d, (b - p) / d
            lo = np.maximum(lo, np.minimum(t1, t2))
            hi = np.minimum(hi, np.maximum(t1, t2))
    return ok & (lo <= hi)
