"""Grid generators over an area given as a polygon layer.

The area is the union of the layer's polygons, but no union is formed:
each polygon yields the grid cells it meets, and the kept cells are
de-duplicated.  Square and geohash cells come from one vectorised pass per
polygon over the cells of its bounding box (``functions/raster.py``);
hexagons test each candidate cell with column expressions. The ``inner``
variants keep the cells that nothing outside the area reaches into.  Work is proportional to the covered cells, not to the bounding
grid, and ids are dense ranks computed without a global window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import pandas as pd
from pyspark.sql import types as T

from mapweave.functions import geometry as G
from mapweave.operators.ids import dense_ids
from mapweave.operators.overlay import packed, subtract_many, unpacked

_CELLS_T = T.ArrayType(T.StructType([T.StructField("i", T.LongType()), T.StructField("j", T.LongType())]))


@F.pandas_udf(_CELLS_T)
def _cells_udf(parts: pd.Series, i0: pd.Series, i1: pd.Series, j0: pd.Series, j1: pd.Series,
               ox: pd.Series, w: pd.Series, oy: pd.Series, h: pd.Series) -> pd.Series:
    from mapweave.functions.raster import cells_met
    out = []
    for text, a, b, c, d, x0, ww, y0, hh in zip(parts, i0, i1, j0, j1, ox, w, oy, h):
        rings = unpacked(text)
        out.append([{"i": i, "j": j} for i, j in cells_met(rings, int(a), int(b), int(c), int(d),
                                                           float(x0), float(ww), float(y0), float(hh))])
    return pd.Series(out)


def cells_meeting(area: DataFrame, geom: str, i0: Column, i1: Column, j0: Column, j1: Column,
                  ox: float, w: float, oy: float, h: float) -> DataFrame:
    """(i, j) of the grid cells each area polygon meets, one row per polygon and cell."""
    g = F.col(geom)
    cells = _cells_udf(packed(g), i0, i1, j0, j1, F.lit(ox), F.lit(w), F.lit(oy), F.lit(h))
    return (area.where(g.isNotNull() & g["xmin"].isNotNull() & g["kind"].isin("Polygon", "MultiPolygon"))
            .select(F.explode(cells).alias("c")).select("c.i", "c.j"))

KM_PER_DEGREE = 111.0
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def area_bounds(area: DataFrame, geom: str = "geometry") -> tuple[float, float, float, float]:
    """Bounds of a layer (one small aggregate)."""
    g = F.col(geom)
    row = area.agg(F.min(g["xmin"]), F.min(g["ymin"]), F.max(g["xmax"]), F.max(g["ymax"])).first()
    if row is None or row[0] is None:
        raise ValueError("the area is empty")
    return float(row[0]), float(row[1]), float(row[2]), float(row[3])


def _require_rows(df: DataFrame, what: str) -> DataFrame:
    if df.isEmpty():
        raise ValueError(f"{what}: the grid is empty")
    return df


def _cell_output(df: DataFrame, order: list[Column], extra: list[str] | None = None) -> DataFrame:
    numbered = dense_ids(df, order, "grid_id")
    g = F.col("cell")
    cols = ["grid_id"] + (extra or [])
    return numbered.select(*cols,
                           ((g["xmin"] + g["xmax"]) / 2).alias("longitude"),
                           ((g["ymin"] + g["ymax"]) / 2).alias("latitude"),
                           F.col("grid_id").alias("_gid"), G.to_wkt(g).alias("geometry"))


def grid_square(area: DataFrame, cell_km: float = 5.0, inner: bool = False,
                geom: str = "geometry") -> DataFrame:
    """Square cells of about ``cell_km`` stretched to the area's bounds, numbered x-major."""
    xmin, ymin, xmax, ymax = area_bounds(area, geom)
    step = cell_km / KM_PER_DEGREE
    nx = max(1, math.floor((xmax - xmin) / step))
    ny = max(1, math.floor((ymax - ymin) / step))
    w, h = (xmax - xmin) / nx, (ymax - ymin) / ny
    g = F.col(geom)

    def index(v, lo, size, n):
        return F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(size)), F.lit(0)), F.lit(n - 1))

    cell = G.box(F.lit(xmin) + F.col("i") * w, F.lit(ymin) + F.col("j") * h,
                 F.lit(xmin) + (F.col("i") + 1) * w, F.lit(ymin) + (F.col("j") + 1) * h)
    lo_i = F.greatest(index(g["xmin"], xmin, w, nx) - 1, F.lit(0))
    hi_i = F.least(index(g["xmax"], xmin, w, nx) + 1, F.lit(nx - 1))
    lo_j = F.greatest(index(g["ymin"], ymin, h, ny) - 1, F.lit(0))
    hi_j = F.least(index(g["ymax"], ymin, h, ny) + 1, F.lit(ny - 1))
    if inner:
        rows = F.sequence(lo_j, hi_j).alias("rows")
        cand = (area.where(g.isNotNull() & g["xmin"].isNotNull()).select(g.alias("g"), F.explode(F.sequence(lo_i, hi_i)).alias("i"), rows)
                .select("g", "i", F.explode("rows").alias("j")).withColumn("cell", cell))
        kept = covered_cells(cand, ["i", "j"])
    else:
        kept = (cells_meeting(area, geom, lo_i.cast("long"), hi_i.cast("long"), lo_j.cast("long"), hi_j.cast("long"),
                              xmin, w, ymin, h)
                .dropDuplicates(["i", "j"]).withColumn("cell", cell))
    return _require_rows(_cell_output(kept, [F.col("i"), F.col("j")]), "grid_square")


def _unbroken(cell: Column, g: Column) -> Column:
    """Whether a polygon surely covers a cell: it covers the centre, and none of its edges comes near the cell."""
    def near(p: Column, q: Column) -> Column:
        return ((F.greatest(p["x"], q["x"]) >= cell["xmin"]) & (F.least(p["x"], q["x"]) <= cell["xmax"])
                & (F.greatest(p["y"], q["y"]) >= cell["ymin"]) & (F.least(p["y"], q["y"]) <= cell["ymax"]))

    edges_near = F.exists(F.flatten(g["parts"]), lambda ring: F.exists(
        F.zip_with(ring, F.slice(ring, 2, F.size(ring)), lambda p, q: F.coalesce(near(p, q), F.lit(False))), lambda found: found))
    return ~edges_near & (G.point_position((cell["xmin"] + cell["xmax"]) / 2, (cell["ymin"] + cell["ymax"]) / 2, g) >= 0)


def covered_cells(candidates: DataFrame, key: list[str]) -> DataFrame:
    """Cells that lie wholly inside the union of the area's polygons.

    ``candidates`` has one row for each cell and polygon whose boxes meet, with the polygon as ``g``. A cell that
    no single polygon surely covers is held against all polygons in it together: nothing may be left of it
    without them. So cells across two adjoining regions stay, and a narrow gap rejects a cell.
    """
    cells = [c for c in candidates.columns if c != "g"]
    cell = F.col("cell")
    met = candidates.where(G.intersects(cell, F.col("g"))).withColumn("whole", _unbroken(cell, F.col("g")))
    grouped = met.groupBy(*key).agg(F.max("whole").alias("whole"), F.collect_list(F.when(~F.col("whole"), F.col("g"))).alias("shapes"),
                                    *(F.first(c).alias(c) for c in cells if c not in key))
    left = G.planar_area(subtract_many(cell, F.when(~F.col("whole"), F.col("shapes"))))
    return grouped.where(F.col("whole") | (left <= 1e-9 * G.planar_area(cell))).select(*cells)


def geohash_text(lon_idx: Column, lat_idx: Column, precision: int) -> Column:
    """Geohash of integer cell indexes (longitude bit first, base-32 characters)."""
    lon_bits = (5 * precision + 1) // 2
    lat_bits = (5 * precision) // 2
    chars = []
    for k in range(precision):
        value = F.lit(0)
        for t in range(5):
            p = 5 * k + t
            if p % 2 == 0:
                bit = F.shiftright(lon_idx, lon_bits - 1 - p // 2).bitwiseAND(1)
            else:
                bit = F.shiftright(lat_idx, lat_bits - 1 - p // 2).bitwiseAND(1)
            value = value + F.shiftleft(bit, 4 - t)
        chars.append(F.substring(F.lit(GEOHASH_ALPHABET), value + 1, 1))
    return F.concat(*chars)


def grid_geohash(area: DataFrame, precision: int = 8, inner: bool = False,
                 geom: str = "geometry") -> DataFrame:
    """Geohash cells that intersect (or lie inside) the area, numbered by sorted hash."""
    lon_bits = (5 * precision + 1) // 2
    lat_bits = (5 * precision) // 2
    w = 360.0 / (1 << lon_bits)
    h = 180.0 / (1 << lat_bits)
    g = F.col(geom)

    def idx_range(lo: Column, hi: Column, origin: float, size: float):
        return F.sequence((F.ceil((lo - origin) / size) - 1).cast("long"),
                          F.floor((hi - origin) / size).cast("long"))

    cell = G.box(F.lit(-180.0) + F.col("i") * w, F.lit(-90.0) + F.col("j") * h,
                 F.lit(-180.0) + (F.col("i") + 1) * w, F.lit(-90.0) + (F.col("j") + 1) * h)
    lo_i = (F.ceil((g["xmin"] + 180.0) / w) - 1).cast("long")
    hi_i = F.floor((g["xmax"] + 180.0) / w).cast("long")
    lo_j = (F.ceil((g["ymin"] + 90.0) / h) - 1).cast("long")
    hi_j = F.floor((g["ymax"] + 90.0) / h).cast("long")
    if inner:
        cand = (area.where(g.isNotNull() & g["xmin"].isNotNull()).select(g.alias("g"))
                .withColumn("i", F.explode(idx_range(F.col("g.xmin"), F.col("g.xmax"), -180.0, w)))
                .withColumn("j", F.explode(idx_range(F.col("g.ymin"), F.col("g.ymax"), -90.0, h)))
                .withColumn("cell", cell))
        kept = covered_cells(cand, ["i", "j"])
    else:
        kept = cells_meeting(area, geom, lo_i, hi_i, lo_j, hi_j, -180.0, w, -90.0, h) \
            .dropDuplicates(["i", "j"]).withColumn("cell", cell)
    kept = kept.withColumn("geohash", geohash_text(F.col("i"), F.col("j"), precision))
    out = _cell_output(kept, [F.col("geohash")], ["geohash"])
    return _require_rows(out.select("grid_id", "geohash", "longitude", "latitude", "_gid", "geometry"),
                         "grid_geohash")


SQRT3 = math.sqrt(3.0)


def _hexagon(cx: Column, cy: Column, side: float) -> Column:
    ring = [F.struct((cx + side * math.cos(math.radians(a))).alias("x"),
                     (cy + side * math.sin(math.radians(a))).alias("y")) for a in range(0, 360, 60)]
    return G.make_geometry(F.lit("Polygon"), F.array(F.array(F.array(*(ring + [ring[0]])))))


def grid_hexagon(area: DataFrame, side_km: float = 2.0, inner: bool = False,
                 geom: str = "geometry") -> DataFrame:
    """Flat-topped hexagons (odd columns shifted up) over the area's bounds padded by 10 %.

    Ids number the whole padded lattice column by column before filtering,
    so kept cells have gaps.
    """
    xmin, ymin, xmax, ymax = area_bounds(area, geom)
    padx, pady = (xmax - xmin) * 0.1, (ymax - ymin) * 0.1
    x0, y0, x1, y1 = xmin - padx, ymin - pady, xmax + padx, ymax + pady
    s = side_km / KM_PER_DEGREE
    dx, dy = 1.5 * s, SQRT3 * s
    ncols = int(math.ceil((x1 - x0) / dx)) + 1
    nrows = int(math.ceil((y1 - y0) / dy)) + 1
    g = F.col(geom)
    cand = (area.where(g.isNotNull() & g["xmin"].isNotNull()).select(g.alias("g"))
            .withColumn("c", F.explode(F.sequence(
                F.greatest(F.floor((F.col("g.xmin") - x0 - s) / dx).cast("long"), F.lit(0).cast("long")),
                F.least(F.ceil((F.col("g.xmax") - x0 + s) / dx).cast("long"), F.lit(ncols - 1).cast("long")))))
            .withColumn("r", F.explode(F.sequence(
                F.greatest(F.floor((F.col("g.ymin") - y0 - dy) / dy).cast("long"), F.lit(0).cast("long")),
                F.least(F.ceil((F.col("g.ymax") - y0 + dy) / dy).cast("long"), F.lit(nrows - 1).cast("long"))))))
    cx = F.lit(x0) + F.col("c") * dx
    cy = F.lit(y0) + F.col("r") * dy + F.when(F.col("c") % 2 == 1, F.lit(dy / 2)).otherwise(F.lit(0.0))
    cand = cand.withColumn("cx", cx).withColumn("cy", cy).withColumn(
        "cell", _hexagon(F.col("cx"), F.col("cy"), s))
    if inner:
        kept = covered_cells(cand, ["c", "r"])
    else:
        kept = cand.where(G.intersects(F.col("cell"), F.col("g"))).select("c", "r", "cx", "cy", "cell").dropDuplicates(["c", "r"])
    out = kept.select((F.col("c") * nrows + F.col("r") + 1).alias("grid_id"),
                      F.col("cx").alias("longitude"), F.col("cy").alias("latitude"),
                      (F.col("c") * nrows + F.col("r") + 1).alias("_gid"),
                      G.to_wkt(F.col("cell")).alias("geometry"))
    return _require_rows(out, "grid_hexagon")


# Edge length in km of the coarsest global hexagon; each finer resolution
# divides it by sqrt(7), like an aperture-7 hierarchy.
GLOBAL_HEX_BASE_KM = 1107.712


def global_hex_side_deg(resolution: int) -> float:
    return GLOBAL_HEX_BASE_KM / (math.sqrt(7.0) ** resolution) / KM_PER_DEGREE


def grid_global_hex(area: DataFrame, resolution: int = 7, geom: str = "geometry") -> DataFrame:
    """Input-independent flat-topped hexagons of a resolution, kept when the centre is inside.

    Cells sit on one axial lattice anchored at (0, 0) for each resolution,
    so a cell's ``hex_index`` (resolution-q-r) does not depend on the input.
    """
    s = global_hex_side_deg(resolution)
    dx, dy = 1.5 * s, SQRT3 * s
    g = F.col(geom)
    cand = (area.where(g.isNotNull() & g["xmin"].isNotNull()).select(g.alias("g"))
            .withColumn("q", F.explode(F.sequence(F.floor(F.col("g.xmin") / dx).cast("long") - 1,
                                                  F.ceil(F.col("g.xmax") / dx).cast("long") + 1))))
    # Axial row range for this column: y = dy * (r + q / 2).
    cand = cand.withColumn("r", F.explode(F.sequence(
        F.floor(F.col("g.ymin") / dy - F.col("q") / 2).cast("long") - 1,
        F.ceil(F.col("g.ymax") / dy - F.col("q") / 2).cast("long") + 1)))
    cx = F.col("q") * dx
    cy = (F.col("r") + F.col("q") / 2) * dy
    cand = cand.withColumn("cx", cx).withColumn("cy", cy)
    kept = (cand.where(G.covers_point(F.col("g"), F.col("cx"), F.col("cy")))
            .select("q", "r", "cx", "cy").dropDuplicates(["q", "r"]))
    hex_index = F.concat_ws("-", F.lit(str(resolution)), F.col("q").cast("string"), F.col("r").cast("string"))
    numbered = dense_ids(kept.withColumn("hex_index", hex_index), [F.col("q"), F.col("r")], "grid_id")
    out = numbered.select("grid_id", "hex_index", F.col("cx").alias("longitude"), F.col("cy").alias("latitude"),
                          F.col("grid_id").alias("_gid"),
                          G.to_wkt(_hexagon(F.col("cx"), F.col("cy"), s)).alias("geometry"))
    return _require_rows(out, "grid_global_hex")
