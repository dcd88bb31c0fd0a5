"""Spatial joins as grid-cell equi-joins.

Spark has no spatial index, so a bare spatial predicate in a join condition
is a nested loop.  We map every geometry's bounding box to the cells of a
regular grid, equi-join on the cell, keep candidate pairs whose boxes meet,
and only then evaluate the exact predicate.

* Points fall in exactly one cell, so point/polygon pairs are unique.
* For box/box pairs, a pair is kept only in the cell that holds the
  lower-left corner of the two boxes' overlap (reference-point
  de-duplication), so no ``distinct`` is needed.
* The polygon side is broadcast only when its exploded size, measured by one
  aggregate over that side, is below ``mapweave.broadcast.maxBytes``;
  otherwise both sides shuffle on (cell, salt), with hot (dense-city) cells
  split over several salts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapweave.functions import geometry as G

DEFAULT_BROADCAST_BYTES = 64 << 20
# Rows per join task before a grid cell counts as hot and is split by salting.
DEFAULT_HOT_CELL_ROWS = 2_000_000
_CX, _CY = "__mw_cx", "__mw_cy"
_SALT = "__mw_salt"


def broadcast_limit(spark) -> int:
    return int(spark.conf.get("mapweave.broadcast.maxBytes", str(DEFAULT_BROADCAST_BYTES)))


def hot_cell_rows(spark) -> int:
    return int(spark.conf.get("mapweave.hotCell.rows", str(DEFAULT_HOT_CELL_ROWS)))


def salted_cell_join(big: DataFrame, small: DataFrame) -> DataFrame:
    """Equi-join on the grid cell that splits hot cells of ``big`` across salt values.

    One partial aggregate counts ``big`` per cell; a cell holding more than
    ``mapweave.hotCell.rows`` rows gets ceil(count / limit) salts.  Rows of
    ``big`` take a hash-chosen salt, and ``small`` rows of a hot cell are
    repeated once per salt, so every pair still meets exactly once while no
    task receives a whole hot cell.  The table of hot cells has at most
    rows / limit entries, which bounds its broadcast.
    """
    limit = hot_cell_rows(big.sparkSession)
    hot = (big.groupBy(_CX, _CY).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > limit)
           .select(_CX, _CY, F.ceil(F.col("__n") / limit).cast("int").alias("__salts")))
    hot = F.broadcast(hot)
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    b = (big.join(hot, [_CX, _CY], "left")
         .withColumn(_SALT, F.when(F.col("__salts").isNull(), F.lit(0))
                     .otherwise(F.pmod(row_hash, F.col("__salts"))).cast("int")).drop("__salts"))
    s_ = (small.join(hot, [_CX, _CY], "left")
          .withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col("__salts"), F.lit(1)) - 1)))
          .drop("__salts"))
    return b.join(s_, [_CX, _CY, _SALT], "inner").drop(_SALT)


def layer_stats(df: DataFrame, geom: str) -> dict:
    """Row count, vertex count, median box extent and bounds of one layer (one small job)."""
    g = F.col(geom)
    extent = F.greatest(g["xmax"] - g["xmin"], g["ymax"] - g["ymin"])
    row = df.where(g.isNotNull() & g["xmin"].isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(G.vertex_count(g)).alias("v"),
        F.percentile_approx(extent, 0.5).alias("med"),
        F.max(extent).alias("mx"),
        F.min(g["xmin"]).alias("xmin"), F.min(g["ymin"]).alias("ymin"), F.max(g["xmax"]).alias("xmax"), F.max(g["ymax"]).alias("ymax"),
    ).first()
    return {"n": row["n"] or 0, "v": row["v"] or 0, "med": row["med"], "max": row["mx"],
            "bounds": (row["xmin"], row["ymin"], row["xmax"], row["ymax"])}


def choose_cell(stats: dict, floor: float = 1e-3, ceiling: float = 5.0) -> float:
    """Cell edge in degrees: the median box extent, clamped."""
    med = stats.get("med")
    if med is None or med <= 0 or math.isnan(med):
        med = 0.05
    return float(min(max(med, floor), ceiling))


def _explode_cells(df: DataFrame, geom: str, cell: float) -> DataFrame:
    g = F.col(geom)
    return (df.where(g.isNotNull() & g["xmin"].isNotNull())
            .withColumn(_CX, F.explode(F.sequence(F.floor(g["xmin"] / cell).cast("long"),
                                                  F.floor(g["xmax"] / cell).cast("long"))))
            .withColumn(_CY, F.explode(F.sequence(F.floor(g["ymin"] / cell).cast("long"),
                                                  F.floor(g["ymax"] / cell).cast("long")))))


def _estimated_bytes(stats: dict, cell: float) -> float:
    med = stats.get("med") or cell
    cells_per = (med / cell + 1) ** 2
    return (stats["v"] * 16 + stats["n"] * 256) * cells_per


def point_polygon_join(points: DataFrame, px: str, py: str,
                       polygons: DataFrame, geom: str,
                       predicate: str = "covers", cell: float | None = None) -> DataFrame:
    """Pairs (point row, polygon row) where the polygon covers the point.

    ``predicate`` is ``covers`` (closed polygon, edges count) or
    ``interior`` (strictly inside).  Column names of the two sides must not
    clash.  Points with NULL coordinates and NULL polygons match nothing.
    """
    stats = layer_stats(polygons, geom)
    cell = cell or choose_cell(stats)
    poly_cells = _explode_cells(polygons, geom, cell)
    pts = (points.where(F.col(px).isNotNull() & F.col(py).isNotNull())
           .withColumn(_CX, F.floor(F.col(px) / cell).cast("long"))
           .withColumn(_CY, F.floor(F.col(py) / cell).cast("long")))
    if _estimated_bytes(stats, cell) <= broadcast_limit(points.sparkSession):
        joined = pts.join(F.broadcast(poly_cells), [_CX, _CY], "inner")
    else:
        joined = salted_cell_join(pts, poly_cells)
    g, x, y = F.col(geom), F.col(px), F.col(py)
    test = G.covers_point(g, x, y) if predicate == "covers" else G.interior_contains_point(g, x, y)
    return joined.where(test).drop(_CX, _CY)


def box_pairs(left: DataFrame, lgeom: str, right: DataFrame, rgeom: str,
              cell: float | None = None, touching: bool = True) -> DataFrame:
    """Candidate pairs whose bounding boxes meet (closed when ``touching``).

    Each pair appears once: it is kept only in the grid cell holding the
    lower-left corner of the boxes' overlap.
    """
    if cell is None:
        stats = layer_stats(right, rgeom)
        lstats = layer_stats(left, lgeom)
        cell = choose_cell({"med": max(stats.get("med") or 0, lstats.get("med") or 0) or None})
    else:
        stats = layer_stats(right, rgeom)
    lc = _explode_cells(left, lgeom, cell)
    rc = _explode_cells(right, rgeom, cell)
    if _estimated_bytes(stats, cell) <= broadcast_limit(left.sparkSession):
        joined = lc.join(F.broadcast(rc), [_CX, _CY], "inner")
    else:
        joined = salted_cell_join(lc, rc)
    a, b = F.col(lgeom), F.col(rgeom)
    if touching:
        meet = (a["xmin"] <= b["xmax"]) & (b["xmin"] <= a["xmax"]) & \
               (a["ymin"] <= b["ymax"]) & (b["ymin"] <= a["ymax"])
    else:
        meet = (a["xmin"] < b["xmax"]) & (b["xmin"] < a["xmax"]) & \
               (a["ymin"] < b["ymax"]) & (b["ymin"] < a["ymax"])
    refx = F.greatest(a["xmin"], b["xmin"])
    refy = F.greatest(a["ymin"], b["ymin"])
    own = (F.floor(refx / cell).cast("long") == F.col(_CX)) & \
          (F.floor(refy / cell).cast("long") == F.col(_CY))
    return joined.where(meet & own).drop(_CX, _CY)


def suffixed(df: DataFrame, cols: list[str], suffix: str) -> list[Column]:
    return [F.col(c).alias(f"{c}{suffix}") for c in cols]
